-- Cohort accounts per exact user_editcount at 2026-12-01 05:42:00.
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
cohort AS (
    SELECT u.user_id, u.user_editcount, u.user_registration,
           CAST(p.recent AS BIGINT) AS user_editcount_ns0_last_year,
           CAST(p.lifetime AS BIGINT) AS user_editcount_ns0_all_time,
           strptime(nullif(u.user_registration, ''), '%Y%m%d%H%M%S') AS registration,
           coalesce(strptime(nullif(u.user_registration, ''), '%Y%m%d%H%M%S'), p.first_edit) AS pseudo_registration
    FROM account u JOIN per_user p ON p.user_id = u.user_id
    WHERE u.user_editcount >= 200 AND p.lifetime >= 200 AND p.recent >= 50
      AND p.first_edit <= TIMESTAMP '2026-10-02 05:42:00'
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
)
SELECT user_editcount AS editcount, CAST(count(*) AS BIGINT) AS cnt, 'user_editcount' AS series
FROM cohort GROUP BY 1 ORDER BY 1
