-- Cleaned table after the load: existing rows plus cleaned rows whose key is absent; among landed
-- repeats the lowest raw_event_id wins; keys with a NULL part never match, so those rows are all added.
WITH c AS (SELECT * FROM {{cleaned_raw_events}}),
keyed AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_timestamp, job_id, agent_id, job_event_name ORDER BY raw_event_id) AS r
        FROM c WHERE job_id IS NOT NULL AND agent_id IS NOT NULL AND job_event_name IS NOT NULL
    ) WHERE r = 1
)
SELECT * FROM agent_events_clean
UNION ALL
SELECT * EXCLUDE (raw_event_id) FROM keyed AS k
WHERE NOT EXISTS (
    SELECT 1 FROM agent_events_clean AS x
    WHERE x.event_timestamp = k.event_timestamp AND x.job_id = k.job_id AND x.agent_id = k.agent_id
      AND x.job_event_name = k.job_event_name)
UNION ALL
SELECT * EXCLUDE (raw_event_id) FROM c WHERE job_id IS NULL OR agent_id IS NULL OR job_event_name IS NULL
