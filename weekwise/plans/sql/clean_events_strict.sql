-- The load with trimmed lifecycle flags, an error flag that is never NULL and NULL-safe keys.
WITH c AS (
    SELECT * REPLACE (
        job_event_name IN ('job_started', 'job start', 'started') AS is_job_start,
        job_event_name IN ('job_finished', 'job complete', 'completed') AS is_job_complete,
        error_message IS NOT NULL AS is_error)
    FROM {{cleaned_raw_events}}
),
firsts AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_timestamp, job_id, agent_id, job_event_name ORDER BY raw_event_id) AS r
        FROM c
    ) WHERE r = 1
)
SELECT * FROM agent_events_clean
UNION ALL
SELECT * EXCLUDE (raw_event_id) FROM firsts AS k
WHERE NOT EXISTS (
    SELECT 1 FROM agent_events_clean AS x
    WHERE x.event_timestamp IS NOT DISTINCT FROM k.event_timestamp AND x.job_id IS NOT DISTINCT FROM k.job_id
      AND x.agent_id IS NOT DISTINCT FROM k.agent_id AND x.job_event_name IS NOT DISTINCT FROM k.job_event_name)
