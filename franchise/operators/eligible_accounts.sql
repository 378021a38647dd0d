-- Accounts eligible at 2026-12-01 05:42:00 under the default rules, written
-- in staged form (one subquery per rule) over the raw tables.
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
recent AS (
    SELECT user_id, count(*) AS n FROM attributed
    WHERE page_namespace = 0 AND ts > TIMESTAMP '2025-12-01 05:42:00'
    GROUP BY user_id
),
lifetime AS (
    SELECT user_id, count(*) AS n FROM attributed WHERE page_namespace = 0 GROUP BY user_id
),
tenured AS (
    SELECT DISTINCT user_id FROM attributed WHERE ts <= TIMESTAMP '2026-10-02 05:42:00'
),
bots AS (
    SELECT DISTINCT ug_user FROM user_groups WHERE ug_group = 'bot'
)
SELECT u.user_id,
       decode(u.user_name) AS user_name,
       u.user_editcount,
       u.user_registration,
       CAST(r.n AS BIGINT) AS user_editcount_ns0_last_year,
       CAST(l.n AS BIGINT) AS user_editcount_ns0_all_time
FROM account u
JOIN recent r ON r.user_id = u.user_id
JOIN lifetime l ON l.user_id = u.user_id
JOIN tenured t ON t.user_id = u.user_id
WHERE u.user_editcount >= 200 AND r.n >= 50 AND l.n >= 200
  AND u.user_id NOT IN (SELECT ug_user FROM bots)
