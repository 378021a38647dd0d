-- The report's statistics table: six measures over the registration date and three counts.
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
           coalesce(strptime(nullif(u.user_registration, ''), '%Y%m%d%H%M%S'), p.first_edit) AS pseudo_registration
    FROM account u JOIN per_user p ON p.user_id = u.user_id
    WHERE u.user_editcount >= 200 AND p.lifetime >= 200 AND p.recent >= 50
      AND p.first_edit <= TIMESTAMP '2026-10-02 05:42:00'
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
),
secs AS (SELECT epoch(pseudo_registration) AS s, * FROM cohort),
q AS (
    SELECT min(s) AS s_min, quantile_cont(s, 0.25) AS s_25, quantile_cont(s, 0.5) AS s_50,
           quantile_cont(s, 0.75) AS s_75, max(s) AS s_max,
           min(user_editcount) AS e_min, quantile_cont(user_editcount, 0.25) AS e_25,
           quantile_cont(user_editcount, 0.5) AS e_50, quantile_cont(user_editcount, 0.75) AS e_75,
           max(user_editcount) AS e_max, avg(user_editcount) AS e_mean,
           min(user_editcount_ns0_all_time) AS l_min, quantile_cont(user_editcount_ns0_all_time, 0.25) AS l_25,
           quantile_cont(user_editcount_ns0_all_time, 0.5) AS l_50, quantile_cont(user_editcount_ns0_all_time, 0.75) AS l_75,
           max(user_editcount_ns0_all_time) AS l_max, avg(user_editcount_ns0_all_time) AS l_mean,
           min(user_editcount_ns0_last_year) AS r_min, quantile_cont(user_editcount_ns0_last_year, 0.25) AS r_25,
           quantile_cont(user_editcount_ns0_last_year, 0.5) AS r_50, quantile_cont(user_editcount_ns0_last_year, 0.75) AS r_75,
           max(user_editcount_ns0_last_year) AS r_max, avg(user_editcount_ns0_last_year) AS r_mean
    FROM secs
)
SELECT m.measure,
       CAST(to_timestamp(floor(m.s)) AS DATE) AS pseudo_registration,
       CAST(m.e AS BIGINT) AS user_editcount,
       CAST(m.l AS BIGINT) AS user_editcount_ns0_all_time,
       CAST(m.r AS BIGINT) AS user_editcount_ns0_last_year
FROM q, LATERAL (VALUES
    ('min', s_min, e_min, l_min, r_min),
    ('25%', s_25, trunc(e_25), trunc(l_25), trunc(r_25)),
    ('50%', s_50, trunc(e_50), trunc(l_50), trunc(r_50)),
    ('75%', s_75, trunc(e_75), trunc(l_75), trunc(r_75)),
    ('max', s_max, e_max, l_max, r_max),
    ('mean', NULL, round_even(e_mean, 0), round_even(l_mean, 0), round_even(r_mean, 0))
) m(measure, s, e, l, r)
