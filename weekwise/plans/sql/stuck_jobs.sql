-- Started jobs with no completion and no failure whose last event before 2026-02-01 is over 168 hours old.
WITH ev AS (SELECT * FROM agent_events_clean WHERE event_timestamp < TIMESTAMP '2026-02-01 00:00:00'),
job_account AS (
    SELECT job_id, account_id FROM (
        SELECT job_id, account_id, row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, account_id) AS r
        FROM ev WHERE job_id IS NOT NULL AND account_id IS NOT NULL
        GROUP BY job_id, account_id
    ) WHERE r = 1
),
per AS (
    SELECT job_id,
        min(CASE WHEN is_job_start THEN event_timestamp END) AS first_start_at,
        max(event_timestamp) AS last_event_at,
        bool_or(is_job_complete) AS any_complete,
        bool_or(job_event_name = 'job_failed') AS any_failed
    FROM ev WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT p.job_id, a.account_id, p.first_start_at, p.last_event_at,
    CAST(date_diff('microsecond', p.last_event_at, TIMESTAMP '2026-02-01 00:00:00') // 86400000000 AS BIGINT) AS idle_days
FROM per AS p LEFT JOIN job_account AS a USING (job_id)
WHERE p.first_start_at IS NOT NULL
  AND NOT coalesce(p.any_complete, false)
  AND NOT coalesce(p.any_failed, false)
  AND p.last_event_at < TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 168 HOUR
