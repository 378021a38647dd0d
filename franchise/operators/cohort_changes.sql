-- Accounts in exactly one of the point-in-time cohorts at 2026-11-01 and
-- 2026-12-01, 05:42:00.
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
    SELECT * FROM (VALUES ('a', TIMESTAMP '2026-11-01 05:42:00'), ('b', TIMESTAMP '2026-12-01 05:42:00')) r(run, t)
),
cohorts AS (
    SELECT r.run, a.user_id
    FROM runs r JOIN attributed a ON a.ts <= r.t
    GROUP BY r.run, a.user_id, r.t
    HAVING count(*) FILTER (WHERE a.main) >= 200
       AND count(*) FILTER (WHERE a.main AND a.ts > r.t - INTERVAL 365 DAY) >= 50
       AND min(a.ts) <= r.t - INTERVAL 60 DAY
)
SELECT coalesce(a.user_id, b.user_id) AS user_id, CASE WHEN b.user_id IS NULL THEN 'left' ELSE 'joined' END AS direction
FROM (SELECT user_id FROM cohorts WHERE run = 'a') a
FULL OUTER JOIN (SELECT user_id FROM cohorts WHERE run = 'b') b ON a.user_id = b.user_id
WHERE a.user_id IS NULL OR b.user_id IS NULL
