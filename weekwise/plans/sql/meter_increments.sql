-- Every non-NULL reading with the previous reading of its (job, cleaned type) and the increase.
WITH r AS (
    SELECT raw_loc_id, job_id,
        CASE WHEN lower(trim(agent_type)) = 'transfomration' THEN 'transformation' ELSE lower(trim(agent_type)) END AS agent_type,
        event_timestamp, metered_amount
    FROM raw_agent_loc WHERE metered_amount IS NOT NULL
)
SELECT raw_loc_id, job_id, agent_type, event_timestamp, metered_amount,
    lag(metered_amount) OVER w AS prev_amount,
    CAST(CAST(metered_amount AS HUGEINT) - lag(CAST(metered_amount AS HUGEINT)) OVER w AS DECIMAL(38, 0)) AS increment
FROM r
WINDOW w AS (PARTITION BY job_id, agent_type ORDER BY event_timestamp, raw_loc_id)
