-- Per account: active weeks, longest run of consecutive active weeks (earliest on ties) and current run.
WITH weeks AS (
    SELECT week_id, week_end_date, row_number() OVER (ORDER BY week_start_date) AS idx
    FROM (SELECT DISTINCT week_id, week_start_date, week_end_date FROM {{dim_calendar}})
),
aw AS (
    SELECT DISTINCT e.account_id, w.idx
    FROM agent_events_clean AS e
    JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
    JOIN weeks AS w ON w.week_id = c.week_id
    WHERE e.account_id IS NOT NULL AND w.week_end_date < DATE '2026-02-01'
),
runs AS (
    SELECT account_id, min(idx) AS s, max(idx) AS t, count(*) AS len
    FROM (SELECT *, idx - row_number() OVER (PARTITION BY account_id ORDER BY idx) AS island FROM aw)
    GROUP BY account_id, island
),
best AS (
    SELECT account_id, len, s, row_number() OVER (PARTITION BY account_id ORDER BY len DESC, s) AS r FROM runs
)
SELECT
    b.account_id,
    CAST((SELECT sum(len) FROM runs AS x WHERE x.account_id = b.account_id) AS BIGINT) AS active_weeks,
    CAST(b.len AS BIGINT) AS longest_streak,
    (SELECT week_id FROM weeks WHERE idx = b.s) AS longest_start_week_id,
    CAST(coalesce((SELECT max(len) FROM runs AS x WHERE x.account_id = b.account_id
        AND x.t = (SELECT max(idx) FROM weeks WHERE week_end_date < DATE '2026-02-01')), 0) AS BIGINT) AS current_streak
FROM best AS b
WHERE b.r = 1
