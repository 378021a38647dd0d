-- Accounts failing exactly one of the five rules, per rule.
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
    SELECT coalesce(u.user_editcount >= 200, false) AS c,
           coalesce(p.lifetime >= 200, false) AS l,
           coalesce(p.recent >= 50, false) AS r,
           coalesce(p.first_edit <= TIMESTAMP '2026-10-02 05:42:00', false) AS t,
           u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot') AS b
    FROM account u LEFT JOIN per_user p ON p.user_id = u.user_id
)
SELECT 'counter' AS rule_name, CAST(count(*) FILTER (WHERE NOT c AND l AND r AND t AND b) AS BIGINT) AS cnt FROM flags
UNION ALL SELECT 'lifetime', CAST(count(*) FILTER (WHERE c AND NOT l AND r AND t AND b) AS BIGINT) FROM flags
UNION ALL SELECT 'recent', CAST(count(*) FILTER (WHERE c AND l AND NOT r AND t AND b) AS BIGINT) FROM flags
UNION ALL SELECT 'tenure', CAST(count(*) FILTER (WHERE c AND l AND r AND NOT t AND b) AS BIGINT) FROM flags
UNION ALL SELECT 'not_bot', CAST(count(*) FILTER (WHERE c AND l AND r AND t AND NOT b) AS BIGINT) FROM flags
