-- Count, mean, sample deviation, min, truncated interpolated quartiles and
-- max of the cohort's three counts at 2026-12-01 05:42:00.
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
    SELECT u.user_editcount, CAST(p.lifetime AS BIGINT) AS user_editcount_ns0_all_time,
           CAST(p.recent AS BIGINT) AS user_editcount_ns0_last_year
    FROM account u JOIN per_user p ON p.user_id = u.user_id
    WHERE u.user_editcount >= 200 AND p.lifetime >= 200 AND p.recent >= 50
      AND p.first_edit <= TIMESTAMP '2026-10-02 05:42:00'
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
),
long AS (
    UNPIVOT cohort ON user_editcount, user_editcount_ns0_all_time, user_editcount_ns0_last_year
    INTO NAME metric VALUE v
)
SELECT metric, CAST(count(v) AS BIGINT) AS cnt, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS BIGINT) AS min,
       CAST(trunc(quantile_cont(v, 0.25)) AS BIGINT) AS p25,
       CAST(trunc(quantile_cont(v, 0.5)) AS BIGINT) AS p50,
       CAST(trunc(quantile_cont(v, 0.75)) AS BIGINT) AS p75,
       CAST(max(v) AS BIGINT) AS max
FROM long GROUP BY metric
