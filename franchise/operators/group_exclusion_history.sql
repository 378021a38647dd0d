-- Cohort size on every day from 2025-12-01 to 2026-12-01 with the bots of that day.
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
    WHERE u.user_editcount >= 200
),
days AS (
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t
    FROM generate_series(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)
),
meets AS (
    SELECT d.as_of_date, d.t, a.user_id
    FROM days d JOIN attributed a ON a.ts <= d.t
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
    SELECT m.as_of_date, EXISTS (
        SELECT 1 FROM terms WHERE gt_user = m.user_id AND (s IS NULL OR s <= m.t) AND (e IS NULL OR e > m.t)
    ) AS bot
    FROM meets m
)
SELECT d.as_of_date, count(*) FILTER (WHERE NOT j.bot) AS cnt, count(*) FILTER (WHERE j.bot) AS excluded
FROM days d LEFT JOIN judged j USING (as_of_date)
GROUP BY d.as_of_date
