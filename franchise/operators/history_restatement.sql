-- The published series beside cohort sizes with the edit counters and bots of each day.
WITH edits AS (
    SELECT DISTINCT rev_id, rev_page, rev_actor, strptime(rev_timestamp, '%Y%m%d%H%M%S') AS ts
    FROM revision
),
attributed AS (
    SELECT u.user_id, e.ts, coalesce(p.page_namespace = 0, false) AS main
    FROM edits e
    JOIN actor a ON e.rev_actor = a.actor_id
    JOIN account u ON a.actor_user = u.user_id
    LEFT JOIN page p ON e.rev_page = p.page_id
),
active AS (
    SELECT * FROM attributed
    WHERE user_id IN (SELECT user_id FROM attributed WHERE main GROUP BY user_id HAVING count(*) >= 200)
),
days AS (
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t
    FROM generate_series(DATE '2019-03-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)
),
meets AS (
    SELECT d.as_of_date, d.t, a.user_id
    FROM days d JOIN active a ON a.ts <= d.t
    GROUP BY d.as_of_date, d.t, a.user_id
    HAVING count(*) FILTER (WHERE a.main) >= 200
       AND count(*) FILTER (WHERE a.main AND a.ts > d.t - INTERVAL 365 DAY) >= 50
       AND min(a.ts) <= d.t - INTERVAL 60 DAY
),
terms AS (
    SELECT gt_user, strptime(gt_start, '%Y%m%d%H%M%S') AS s, strptime(gt_end, '%Y%m%d%H%M%S') AS e
    FROM group_terms WHERE gt_group = 'bot'
),
judged AS (
    SELECT m.as_of_date, coalesce((
        SELECT arg_max(struct_pack(v := cl_editcount), (cl_time, cl_id)).v >= 200
        FROM counter_log WHERE cl_user = m.user_id AND strptime(cl_time, '%Y%m%d%H%M%S') <= m.t), false) AS high
    FROM meets m
    WHERE NOT EXISTS (SELECT 1 FROM terms WHERE gt_user = m.user_id AND (s IS NULL OR s <= m.t) AND (e IS NULL OR e > m.t))
),
points AS (
    SELECT strptime(split_part(trim(line), ',', 1), '%Y/%m/%d')::DATE AS as_of_date,
           arg_max(CAST(split_part(trim(line), ',', 2) AS BIGINT), line_no) AS published
    FROM history_lines
    WHERE regexp_full_match(trim(line), '\d{4}/\d{2}/\d{2},0*\d{1,18},"grtv"')
      AND try_strptime(split_part(trim(line), ',', 1), '%Y/%m/%d') IS NOT NULL
    GROUP BY 1
)
SELECT d.as_of_date, p.published, count(*) FILTER (WHERE j.high) AS cnt, count(*) FILTER (WHERE NOT j.high) AS low_counter
FROM days d LEFT JOIN judged j USING (as_of_date) LEFT JOIN points p USING (as_of_date)
GROUP BY d.as_of_date, p.published
