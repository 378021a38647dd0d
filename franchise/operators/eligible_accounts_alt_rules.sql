-- The cohort at 2026-12-01 05:42:00 under thresholds 100 and 20, a 730-day
-- window, 180-day tenure, namespaces 0 and 14, groups bot and flood excluded.
WITH edits AS (
    SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts
    FROM revision
),
attributed AS (
    SELECT e.rev_id, u.user_id, e.ts, p.page_namespace
    FROM edits e
    JOIN actor a ON e.rev_actor = a.actor_id
    JOIN account u ON a.actor_user = u.user_id
    LEFT JOIN page p ON e.rev_page = p.page_id
),
per_user AS (
    SELECT user_id,
           count(*) FILTER (WHERE page_namespace IN (0, 14)) AS lifetime,
           count(*) FILTER (WHERE page_namespace IN (0, 14) AND ts > TIMESTAMP '2024-12-01 05:42:00') AS recent,
           min(ts) AS first_edit
    FROM attributed GROUP BY user_id
)
SELECT u.user_id, decode(u.user_name) AS user_name, u.user_editcount, u.user_registration,
       CAST(p.recent AS BIGINT) AS user_editcount_ns0_last_year,
       CAST(p.lifetime AS BIGINT) AS user_editcount_ns0_all_time
FROM account u JOIN per_user p ON p.user_id = u.user_id
WHERE u.user_editcount >= 100 AND p.lifetime >= 100 AND p.recent >= 20
  AND p.first_edit <= TIMESTAMP '2026-06-04 05:42:00'
  AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group IN ('bot', 'flood'))
