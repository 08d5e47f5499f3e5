-- Per calendar week with events: rows, and distinct jobs with a start event (untrimmed name test).
SELECT c.week_id,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(DISTINCT CASE WHEN lower(e.job_event_name) IN ('job_started', 'job start', 'started') THEN e.job_id END) AS BIGINT) AS jobs_started
FROM raw_agent_events AS e
JOIN {{dim_calendar}} AS c ON c.full_date = CAST(e.event_timestamp AS DATE)
GROUP BY c.week_id
