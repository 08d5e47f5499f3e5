-- Each event with its job's newest transformation reading up to then.
WITH readings AS (
    SELECT job_id, event_timestamp, max_by(metered_amount, raw_loc_id) AS metered_amount
    FROM raw_agent_loc
    WHERE job_id IS NOT NULL AND metered_amount IS NOT NULL AND lower(trim(agent_type, ' ')) IN ('transformation', 'transfomration')
    GROUP BY job_id, event_timestamp
)
SELECT e.raw_event_id, e.job_id, e.event_timestamp, r.metered_amount AS loc_in_force, r.event_timestamp AS read_at
FROM raw_agent_events AS e ASOF LEFT JOIN readings AS r ON e.job_id = r.job_id AND e.event_timestamp >= r.event_timestamp
