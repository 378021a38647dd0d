-- Valid lines of the published series, per day the one furthest down.
WITH t AS (
    SELECT line_no, trim(line, ' ') AS s FROM history_lines
),
shaped AS (
    SELECT line_no, s,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 1) AS d,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 2) AS n
    FROM t
),
valid AS (
    SELECT line_no, CAST(try_strptime(d, '%Y/%m/%d') AS DATE) AS as_of_date, TRY_CAST(n AS BIGINT) AS cnt
    FROM shaped
    WHERE d <> '' AND try_strptime(d, '%Y/%m/%d') IS NOT NULL
      AND strftime(try_strptime(d, '%Y/%m/%d'), '%Y/%m/%d') = d AND TRY_CAST(n AS BIGINT) IS NOT NULL
)
SELECT as_of_date, arg_max(cnt, line_no) AS cnt, 'grtv' AS series
FROM valid GROUP BY as_of_date
