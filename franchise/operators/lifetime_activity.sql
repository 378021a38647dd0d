-- Lifetime article edits of accounts with counter >= 200 and at least one.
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
)
SELECT a.user_id, CAST(count(*) AS BIGINT) AS user_editcount_ns0_all_time
FROM attributed a JOIN account u ON u.user_id = a.user_id
WHERE u.user_editcount >= 200 AND a.page_namespace = 0
GROUP BY a.user_id
