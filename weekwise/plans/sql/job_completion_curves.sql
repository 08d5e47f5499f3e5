-- Kaplan-Meier estimate of the share of jobs completed, per week of start and day after it.
WITH events AS (SELECT * FROM {{clean_events}} WHERE job_id IS NOT NULL AND event_timestamp < '2026-02-01'),
starts AS (SELECT job_id, min(event_timestamp) AS s FROM events WHERE is_job_start GROUP BY job_id),
jobs AS (
    SELECT s.job_id, any_value(s.s) AS s, min(e.event_timestamp) AS done
    FROM starts AS s LEFT JOIN events AS e ON e.job_id = s.job_id AND e.is_job_complete AND e.event_timestamp >= s.s GROUP BY s.job_id
),
days AS (
    SELECT c.week_id, done IS NOT NULL AS done, date_diff('microsecond', s, coalesce(done, TIMESTAMP '2026-02-01')) // 86400000000 AS day
    FROM jobs JOIN {{dim_calendar}} AS c ON c.full_date = CAST(s AS DATE) WHERE c.week_id >= 202401
),
counts AS (
    SELECT d.week_id, d.day, count(*) FILTER (done) AS completed,
        (SELECT count(*) FROM days AS x WHERE x.week_id = d.week_id AND x.day >= d.day) AS at_risk
    FROM days AS d GROUP BY d.week_id, d.day
)
SELECT week_id, day, at_risk, completed, 1 - product(1 - completed / at_risk) OVER (PARTITION BY week_id ORDER BY day) AS completed_share
FROM counts WHERE completed > 0
