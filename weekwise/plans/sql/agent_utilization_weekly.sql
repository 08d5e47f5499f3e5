-- Per agent and calendar week: distinct jobs, active days, events and error events.
SELECT e.agent_id, c.week_id,
    CAST(count(DISTINCT e.job_id) AS BIGINT) AS jobs,
    CAST(count(DISTINCT e.event_date) AS BIGINT) AS active_days,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE e.is_error) AS BIGINT) AS error_events
FROM agent_events_clean AS e
JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
WHERE e.agent_id IS NOT NULL
GROUP BY e.agent_id, c.week_id
