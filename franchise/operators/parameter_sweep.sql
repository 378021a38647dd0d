-- Cohort size for each pair of lifetime/counter and recent thresholds.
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
candidates AS (
    SELECT u.user_editcount, p.lifetime, p.recent
    FROM account u JOIN per_user p ON p.user_id = u.user_id
    WHERE p.first_edit <= TIMESTAMP '2026-10-02 05:42:00'
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
),
grid AS (
    SELECT t.min_total, r.min_recent
    FROM (VALUES (100), (200), (300), (500)) t(min_total), (VALUES (10), (25), (50), (100)) r(min_recent)
)
SELECT CAST(g.min_total AS INTEGER) AS min_total, CAST(g.min_recent AS INTEGER) AS min_recent,
       CAST(count(c.user_editcount) AS BIGINT) AS cnt
FROM grid g LEFT JOIN candidates c
  ON c.user_editcount >= g.min_total AND c.lifetime >= g.min_total AND c.recent >= g.min_recent
GROUP BY g.min_total, g.min_recent
