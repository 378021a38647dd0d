-- Per account, eligible days among the daily instants 2025-12-01..2026-12-01.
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
    SELECT d.as_of_date, a.user_id
    FROM days d JOIN attributed a ON a.ts <= d.t
    GROUP BY d.as_of_date, a.user_id, d.t
    HAVING count(*) FILTER (WHERE a.main) >= 200
       AND count(*) FILTER (WHERE a.main AND a.ts > d.t - INTERVAL 365 DAY) >= 50
       AND min(a.ts) <= d.t - INTERVAL 60 DAY
)
SELECT user_id, min(as_of_date) AS first_day, max(as_of_date) AS last_day, CAST(count(*) AS BIGINT) AS days
FROM per_day GROUP BY user_id
