-- Per account and calendar week: events, distinct jobs, started and completed jobs, error events.
SELECT
    e.account_id,
    c.week_id,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT e.job_id) AS BIGINT) AS jobs,
    CAST(count(DISTINCT CASE WHEN e.is_job_start THEN e.job_id END) AS BIGINT) AS jobs_started,
    CAST(count(DISTINCT CASE WHEN e.is_job_complete THEN e.job_id END) AS BIGINT) AS jobs_completed,
    CAST(count(*) FILTER (WHERE e.is_error) AS BIGINT) AS error_events
FROM agent_events_clean AS e
JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
WHERE e.account_id IS NOT NULL
GROUP BY e.account_id, c.week_id
