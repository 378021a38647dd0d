-- Fixed and calendar cutoffs of the default rules for every day of the
-- published series, at 05:42:00, with their 14-digit forms.
WITH t AS (
    SELECT trim(line, ' ') AS s FROM history_lines
),
shaped AS (
    SELECT regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 1) AS d,
           regexp_extract(s, '^([0-9]{4}/[0-9]{2}/[0-9]{2}),([0-9]+),"grtv"$', 2) AS n
    FROM t
),
days AS (
    SELECT DISTINCT CAST(try_strptime(d, '%Y/%m/%d') AS DATE) AS as_of_date FROM shaped
    WHERE d <> '' AND try_strptime(d, '%Y/%m/%d') IS NOT NULL
      AND strftime(try_strptime(d, '%Y/%m/%d'), '%Y/%m/%d') = d AND TRY_CAST(n AS BIGINT) IS NOT NULL
),
cut AS (
    SELECT as_of_date, CAST(as_of_date AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS as_of,
           CAST(as_of_date AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' - INTERVAL 365 DAY AS recent_fixed,
           CAST(as_of_date AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' - INTERVAL 60 DAY AS tenure_fixed,
           CASE WHEN day(as_of_date - INTERVAL 12 MONTH) = day(as_of_date)
                THEN CAST(as_of_date - INTERVAL 12 MONTH AS TIMESTAMP) + INTERVAL '5 hours 42 minutes'
                ELSE CAST(last_day(as_of_date - INTERVAL 12 MONTH) AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds'
           END AS recent_calendar,
           CASE WHEN day(as_of_date - INTERVAL 2 MONTH) = day(as_of_date)
                THEN CAST(as_of_date - INTERVAL 2 MONTH AS TIMESTAMP) + INTERVAL '5 hours 42 minutes'
                ELSE CAST(last_day(as_of_date - INTERVAL 2 MONTH) AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds'
           END AS tenure_calendar
    FROM days
)
SELECT as_of_date, as_of,
       recent_fixed, strftime(recent_fixed, '%Y%m%d%H%M%S') AS recent_fixed_digits,
       tenure_fixed, strftime(tenure_fixed, '%Y%m%d%H%M%S') AS tenure_fixed_digits,
       recent_calendar, strftime(recent_calendar, '%Y%m%d%H%M%S') AS recent_calendar_digits,
       tenure_calendar, strftime(tenure_calendar, '%Y%m%d%H%M%S') AS tenure_calendar_digits
FROM cut
