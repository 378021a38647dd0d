-- Which of the five rules every account passes at 2026-12-01 05:42:00.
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
           count(*) FILTER (WHERE page_namespace = 0) AS lifetime,
           count(*) FILTER (WHERE page_namespace = 0 AND ts > TIMESTAMP '2025-12-01 05:42:00') AS recent,
           min(ts) AS first_edit
    FROM attributed GROUP BY user_id
),
flags AS (
    SELECT u.user_id,
           coalesce(u.user_editcount >= 200, false) AS pass_counter,
           coalesce(p.lifetime >= 200, false) AS pass_lifetime,
           coalesce(p.recent >= 50, false) AS pass_recent,
           coalesce(p.first_edit <= TIMESTAMP '2026-10-02 05:42:00', false) AS pass_tenure,
           u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot') AS pass_not_bot
    FROM account u LEFT JOIN per_user p ON p.user_id = u.user_id
)
SELECT *, pass_counter AND pass_lifetime AND pass_recent AND pass_tenure AND pass_not_bot AS eligible
FROM flags
