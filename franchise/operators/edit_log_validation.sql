-- Data-quality counts over the edit log at 2026-12-01 05:42:00.
WITH edits AS (
    SELECT rev_id, count(*) AS copies, min(rev_page) AS rev_page, min(rev_actor) AS rev_actor,
           min(strptime(rev_timestamp, '%Y%m%d%H%M%S')) AS ts
    FROM revision GROUP BY rev_id
),
checked AS (
    SELECT e.*, p.page_id, a.actor_id, a.actor_user, u.user_id,
           max(e.ts) OVER (ORDER BY e.rev_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM edits e
    LEFT JOIN page p ON p.page_id = e.rev_page
    LEFT JOIN actor a ON a.actor_id = e.rev_actor
    LEFT JOIN account u ON u.user_id = a.actor_user
)
SELECT check_name, CAST(cnt AS BIGINT) AS cnt FROM (
    SELECT sum(copies) AS "rows",
           sum(copies) - count(*) AS repeated_rows,
           count(*) FILTER (WHERE page_id IS NULL) AS unknown_page,
           count(*) FILTER (WHERE actor_id IS NULL) AS unknown_actor,
           count(*) FILTER (WHERE actor_id IS NOT NULL AND actor_user IS NULL) AS anonymous,
           count(*) FILTER (WHERE actor_user IS NOT NULL AND user_id IS NULL) AS unknown_account,
           count(*) FILTER (WHERE ts > TIMESTAMP '2026-12-01 05:42:00') AS after_as_of,
           count(*) FILTER (WHERE ts < max_before) AS late
    FROM checked
) UNPIVOT (cnt FOR check_name IN ("rows", repeated_rows, unknown_page, unknown_actor, anonymous,
                                  unknown_account, after_as_of, late))
