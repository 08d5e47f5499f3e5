-- Clock hours and cleaned agent types with at least five error events.
SELECT * FROM (
    SELECT date_trunc('hour', event_timestamp) AS window_start,
        CASE WHEN lower(trim(agent_type)) = 'transfomration' THEN 'transformation' ELSE lower(trim(agent_type)) END AS agent_type,
        CAST(count(error) AS BIGINT) AS error_events,
        CAST(count(*) AS BIGINT) AS events
    FROM raw_agent_events
    GROUP BY 1, 2
) WHERE error_events >= 5
