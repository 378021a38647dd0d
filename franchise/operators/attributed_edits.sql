-- Distinct edits resolved to existing accounts, with the page namespace.
WITH edits AS (
    SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts
    FROM revision
)
SELECT e.rev_id, u.user_id, decode(u.user_name) AS user_name, e.ts, p.page_namespace
FROM edits e
JOIN actor a ON e.rev_actor = a.actor_id
JOIN account u ON a.actor_user = u.user_id
LEFT JOIN page p ON e.rev_page = p.page_id
