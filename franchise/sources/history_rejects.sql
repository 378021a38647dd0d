-- Lines that are neither valid points, blank, nor the header.
WITH t AS (
    SELECT line_no, line, trim(line, ' ') AS s FROM history_lines
),
shaped AS (
    SELECT line_no, line, s,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 1) AS d,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 2) AS n
    FROM t
)
SELECT line_no, line FROM shaped
WHERE s <> '' AND s <> 'date,cnt,series'
  AND NOT coalesce(d <> '' AND try_strptime(d, '%Y/%m/%d') IS NOT NULL
                   AND strftime(try_strptime(d, '%Y/%m/%d'), '%Y/%m/%d') = d
                   AND TRY_CAST(n AS BIGINT) IS NOT NULL, false)
