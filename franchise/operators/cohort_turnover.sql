-- Cohort size at 05:42:00 on the first day of each month from 2025-12 to
-- 2026-12, with the accounts that joined and left since the previous month.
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
runs AS (
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t,
           row_number() OVER (ORDER BY d) - 1 AS idx
    FROM generate_series(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 MONTH) g(d)
),
cohorts AS (
    SELECT r.idx, a.user_id
    FROM runs r JOIN attributed a ON a.ts <= r.t
    GROUP BY r.idx, a.user_id, r.t
    HAVING count(*) FILTER (WHERE a.main) >= 200
       AND count(*) FILTER (WHERE a.main AND a.ts > r.t - INTERVAL 365 DAY) >= 50
       AND min(a.ts) <= r.t - INTERVAL 60 DAY
)
SELECT r.as_of_date,
       CAST((SELECT count(*) FROM cohorts c WHERE c.idx = r.idx) AS BIGINT) AS cnt,
       CAST(CASE WHEN r.idx = 0 THEN 0 ELSE (SELECT count(*) FROM cohorts c WHERE c.idx = r.idx
            AND c.user_id NOT IN (SELECT user_id FROM cohorts p WHERE p.idx = r.idx - 1)) END AS BIGINT) AS joined,
       CAST(CASE WHEN r.idx = 0 THEN 0 ELSE (SELECT count(*) FROM cohorts p WHERE p.idx = r.idx - 1
            AND p.user_id NOT IN (SELECT user_id FROM cohorts c WHERE c.idx = r.idx)) END AS BIGINT) AS "left"
FROM runs r
