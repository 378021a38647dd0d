-- Periods in which accounts met all rules, from running counts over every edit.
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
      AND u.user_id NOT IN (SELECT ug_user FROM user_groups WHERE ug_group = 'bot')
),
moves AS (
    SELECT user_id, ts AS moment, 1 AS total, 1 AS recent, 0 AS tenured FROM attributed WHERE main
    UNION ALL
    SELECT user_id, ts + INTERVAL 365 DAY, 0, -1, 0 FROM attributed WHERE main
    UNION ALL
    SELECT user_id, min(ts) + INTERVAL 60 DAY, 0, 0, 1 FROM attributed GROUP BY user_id
),
moments AS (
    SELECT user_id, moment, sum(total) AS total, sum(recent) AS recent, sum(tenured) AS tenured
    FROM moves GROUP BY user_id, moment
),
state AS (
    SELECT user_id, moment,
           sum(total) OVER w >= 200 AND sum(recent) OVER w >= 50 AND sum(tenured) OVER w = 1 AS entitled
    FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY moment)
),
turns AS (
    SELECT * FROM state
    QUALIFY entitled != lag(entitled, 1, false) OVER (PARTITION BY user_id ORDER BY moment)
),
periods AS (
    SELECT user_id, entitled, moment AS valid_from, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS valid_to
    FROM turns
)
SELECT user_id, valid_from, valid_to FROM periods WHERE entitled
