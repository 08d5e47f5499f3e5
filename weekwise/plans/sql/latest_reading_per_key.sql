-- The newest non-NULL reading per (job, cleaned type), ties to the highest raw_loc_id.
SELECT raw_loc_id, job_id, agent_id, agent_type, metered_amount, event_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, agent_type ORDER BY event_timestamp DESC, raw_loc_id DESC) AS r
    FROM (
        SELECT raw_loc_id, job_id, agent_id,
            CASE WHEN lower(trim(agent_type)) = 'transfomration' THEN 'transformation' ELSE lower(trim(agent_type)) END AS agent_type,
            metered_amount, event_timestamp
        FROM raw_agent_loc WHERE metered_amount IS NOT NULL
    )
)
WHERE r = 1
