-- Days between the first and last valid point that have no valid point.
WITH t AS (
    SELECT trim(line, ' ') AS s FROM history_lines
),
shaped AS (
    SELECT regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 1) AS d,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 2) AS n
    FROM t
),
points AS (
    SELECT DISTINCT CAST(try_strptime(d, '%Y/%m/%d') AS DATE) AS day FROM shaped
    WHERE d <> '' AND try_strptime(d, '%Y/%m/%d') IS NOT NULL
      AND strftime(try_strptime(d, '%Y/%m/%d'), '%Y/%m/%d') = d AND TRY_CAST(n AS BIGINT) IS NOT NULL
)
SELECT CAST(g AS DATE) AS gap_date
FROM generate_series((SELECT min(day) FROM points) + 1, (SELECT max(day) FROM points) - 1, INTERVAL 1 DAY) s(g)
WHERE CAST(g AS DATE) NOT IN (SELECT day FROM points)
