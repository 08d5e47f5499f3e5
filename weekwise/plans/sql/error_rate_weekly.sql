-- Per week and stored agent type: events, error events, timeout events and the error rate.
SELECT c.week_id, e.agent_type,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(e.error_message) AS BIGINT) AS error_events,
    CAST(count(*) FILTER (WHERE contains(lower(replace(e.error_message, 'İ', 'i' || chr(775))), 'timeout')) AS BIGINT) AS timeout_events,
    CAST(count(e.error_message) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate
FROM agent_events_clean AS e
JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
GROUP BY c.week_id, e.agent_type
