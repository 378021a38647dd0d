-- Accounts with counter >= 200 and >= 50 article edits after 2025-12-01 05:42:00.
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
SELECT u.user_id, decode(u.user_name) AS user_name, u.user_editcount, u.user_registration,
       CAST(r.n AS BIGINT) AS user_editcount_ns0_last_year
FROM account u
JOIN (SELECT user_id, count(*) AS n FROM attributed
      WHERE page_namespace = 0 AND ts > TIMESTAMP '2025-12-01 05:42:00' GROUP BY user_id) r
  ON r.user_id = u.user_id
WHERE u.user_editcount >= 200 AND r.n >= 50
