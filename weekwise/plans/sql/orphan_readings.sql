-- Readings whose job never appears in the landed or cleaned events.
SELECT
    job_id,
    CAST(count(*) AS BIGINT) AS readings,
    min(event_timestamp) AS first_reading_at,
    max(event_timestamp) AS last_reading_at,
    max(metered_amount) AS max_amount
FROM raw_agent_loc
WHERE job_id IS NOT NULL
  AND job_id NOT IN (SELECT job_id FROM raw_agent_events WHERE job_id IS NOT NULL)
  AND job_id NOT IN (SELECT job_id FROM agent_events_clean WHERE job_id IS NOT NULL)
GROUP BY job_id
