-- Per-account activity at 2026-12-01 05:42:00 (recent after 2025-12-01 05:42:00).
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
SELECT user_id,
       CAST(count(*) AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE page_namespace = 0) AS BIGINT) AS main_edits,
       CAST(count(*) FILTER (WHERE page_namespace = 0 AND ts > TIMESTAMP '2025-12-01 05:42:00') AS BIGINT) AS main_recent,
       min(ts) AS first_edit,
       max(ts) AS last_edit
FROM attributed
GROUP BY user_id
