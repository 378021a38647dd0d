-- What each nightly run from 2025-12-01 to 2026-12-01 found in the files delivered by then.
WITH edits AS (
    SELECT r.rev_id, any_value(r.rev_page) AS rev_page, any_value(r.rev_actor) AS rev_actor,
           strptime(any_value(r.rev_timestamp), '%Y%m%d%H%M%S') AS ts,
           min(strptime(f.lf_delivered, '%Y%m%d%H%M%S')) AS arrived
    FROM revision r JOIN log_files f ON r.rev_id BETWEEN f.lf_first_rev AND f.lf_last_rev
    GROUP BY r.rev_id
),
days AS (
    SELECT CAST(d AS DATE) AS as_of_date, CAST(d AS TIMESTAMP) + INTERVAL '5 hours 42 minutes' AS t
    FROM generate_series(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 DAY) g(d)
),
attributed AS (
    SELECT u.user_id, e.ts, e.arrived, coalesce(p.page_namespace = 0, false) AS main
    FROM edits e
    JOIN actor a ON e.rev_actor = a.actor_id
    JOIN account u ON a.actor_user = u.user_id
    LEFT JOIN page p ON e.rev_page = p.page_id
    WHERE u.user_editcount >= 200
      AND NOT EXISTS (SELECT 1 FROM user_groups g WHERE g.ug_user = u.user_id AND g.ug_group = 'bot')
),
found AS (
    SELECT d.as_of_date, a.user_id,
           count(*) FILTER (WHERE a.main AND a.arrived <= d.t) >= 200
             AND count(*) FILTER (WHERE a.main AND a.arrived <= d.t AND a.ts > d.t - INTERVAL 365 DAY) >= 50
             AND coalesce(min(a.ts) FILTER (WHERE a.arrived <= d.t) <= d.t - INTERVAL 60 DAY, false) AS seen,
           count(*) FILTER (WHERE a.main) >= 200
             AND count(*) FILTER (WHERE a.main AND a.ts > d.t - INTERVAL 365 DAY) >= 50
             AND min(a.ts) <= d.t - INTERVAL 60 DAY AS revised
    FROM days d JOIN attributed a ON a.ts <= d.t
    GROUP BY d.as_of_date, d.t, a.user_id
),
sizes AS (
    SELECT as_of_date, count(*) FILTER (WHERE seen) AS cnt, count(*) FILTER (WHERE revised) AS revised
    FROM found GROUP BY as_of_date
),
new AS (
    SELECT d.as_of_date, count(e.rev_id) AS new_edits
    FROM days d LEFT JOIN edits e ON e.arrived > d.t - INTERVAL 24 HOUR AND e.arrived <= d.t
    GROUP BY d.as_of_date
)
SELECT n.as_of_date, n.new_edits, coalesce(s.cnt, 0) AS cnt, coalesce(s.revised, 0) AS revised
FROM new n LEFT JOIN sizes s USING (as_of_date)
