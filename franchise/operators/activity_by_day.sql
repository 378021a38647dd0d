-- Edits per account and day, days ending at 05:42:00.
WITH edits AS (
    SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts
    FROM revision
)
SELECT u.user_id,
       CAST(e.ts - INTERVAL '5 hours 42 minutes 1 second' AS DATE) + 1 AS as_of_date,
       count(*) AS edits,
       count(*) FILTER (WHERE p.page_namespace = 0) AS main_edits
FROM edits e
JOIN actor a ON e.rev_actor = a.actor_id
JOIN account u ON a.actor_user = u.user_id
LEFT JOIN page p ON e.rev_page = p.page_id
GROUP BY ALL
