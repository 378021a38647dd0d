-- Cohort size at 05:42:00 on every day from 2025-12-01 to 2026-12-01,
-- counting only edits made by each instant; written as a plain range join.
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
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t
    FROM generate_series(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)
),
per_day AS (
    SELECT d.as_of_date, a.user_id,
           count(*) FILTER (WHERE a.main) AS lifetime,
           count(*) FILTER (WHERE a.main AND a.ts > d.t - INTERVAL 365 DAY) AS recent,
           min(a.ts) AS first_edit, d.t
    FROM days d JOIN attributed a ON a.ts <= d.t
    GROUP BY d.as_of_date, a.user_id, d.t
)
SELECT d.as_of_date,
       CAST(count(p.user_id) FILTER (WHERE p.lifetime >= 200 AND p.recent >= 50
                                     AND p.first_edit <= p.t - INTERVAL 60 DAY) AS BIGINT) AS cnt,
       'grtv' AS series
FROM days d LEFT JOIN per_day p ON p.as_of_date = d.as_of_date
GROUP BY d.as_of_date
