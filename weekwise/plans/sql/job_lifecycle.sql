-- One row per non-NULL job: account, creation, first start and completion, last event, counts,
-- final state and whole seconds from first start to first completion.
WITH job_account AS (
    SELECT job_id, account_id FROM (
        SELECT job_id, account_id, row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, account_id) AS r
        FROM agent_events_clean WHERE job_id IS NOT NULL AND account_id IS NOT NULL
        GROUP BY job_id, account_id
    ) WHERE r = 1
),
per AS (
    SELECT
        job_id,
        min(CASE WHEN job_event_name IN ('job created', 'job_created') THEN event_timestamp END) AS created_at,
        min(CASE WHEN is_job_start THEN event_timestamp END) AS first_start_at,
        min(CASE WHEN is_job_complete THEN event_timestamp END) AS first_complete_at,
        max(event_timestamp) AS last_event_at,
        count(*) AS events,
        count(*) FILTER (WHERE is_job_start) AS starts,
        count(*) FILTER (WHERE is_error) AS error_events,
        bool_or(is_job_complete) AS any_complete,
        bool_or(job_event_name = 'job_failed') AS any_failed
    FROM agent_events_clean
    WHERE job_id IS NOT NULL
    GROUP BY job_id
)
SELECT
    p.job_id, a.account_id, p.created_at, p.first_start_at, p.first_complete_at, p.last_event_at,
    CAST(p.events AS BIGINT) AS events, CAST(p.starts AS BIGINT) AS starts, CAST(p.error_events AS BIGINT) AS error_events,
    CASE WHEN p.any_complete THEN 'completed' WHEN p.any_failed THEN 'failed' ELSE 'open' END AS final_state,
    CAST(CASE WHEN p.first_complete_at >= p.first_start_at
         THEN date_diff('microsecond', p.first_start_at, p.first_complete_at) // 1000000 END AS BIGINT) AS duration_s
FROM per AS p LEFT JOIN job_account AS a USING (job_id)
