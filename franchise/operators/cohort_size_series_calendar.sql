-- Cohort size at 05:42:00 on every day from 2025-12-01 to 2026-12-01 with
-- calendar cutoffs: same day and time a year (recent) and two months (tenure)
-- earlier, or 23:59:59 on the target month's last day when that day is missing.
WITH edits AS (
    SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts
    FROM revision
),
attributed AS (
    SELECT u.user_id, e.ts, coalesce(p.page_namespace = 0, false) AS main
    FROM edits e
    JOIN actor a ON e.rev_actor = a.actor_id
    JOIN account u ON a.actor_user = u.user_id
    LEFT JOIN page p ON e.rev_page = p.page_id
    WHERE u.user_editcount >= 200
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
),
days AS (
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t,
           CASE WHEN day(CAST(d AS DATE) - INTERVAL 12 MONTH) = day(d)
                THEN CAST(d AS TIMESTAMP) - INTERVAL 12 MONTH + INTERVAL '5 hours 42 minutes'
                ELSE CAST(last_day(CAST(d AS DATE) - INTERVAL 12 MONTH) AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds'
           END AS r,
           CASE WHEN day(CAST(d AS DATE) - INTERVAL 2 MONTH) = day(d)
                THEN CAST(d AS TIMESTAMP) - INTERVAL 2 MONTH + INTERVAL '5 hours 42 minutes'
                ELSE CAST(last_day(CAST(d AS DATE) - INTERVAL 2 MONTH) AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds'
           END AS tn
    FROM generate_series(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)
),
per_day AS (
    SELECT d.as_of_date, a.user_id
    FROM days d JOIN attributed a ON a.ts <= d.t
    GROUP BY d.as_of_date, a.user_id, d.r, d.tn
    HAVING count(*) FILTER (WHERE a.main) >= 200
       AND count(*) FILTER (WHERE a.main AND a.ts > d.r) >= 50
       AND min(a.ts) <= d.tn
)
SELECT d.as_of_date, CAST(count(p.user_id) AS BIGINT) AS cnt, 'grtv' AS series
FROM days d LEFT JOIN per_day p ON p.as_of_date = d.as_of_date
GROUP BY d.as_of_date
