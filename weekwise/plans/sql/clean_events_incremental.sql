-- Cleaned table after applying ingestion-day batches in order: a keyed row comes from the
-- earliest batch holding its key (lowest raw_event_id within it) unless the key was stored;
-- rows with a NULL key part are all added. Undated rows form the last batch.
WITH c AS (
    SELECT *, coalesce(CAST(r.ingested_at AS DATE), DATE '9999-12-31') AS batch
    FROM {{cleaned_raw_events}} AS x JOIN (SELECT raw_event_id, ingested_at FROM raw_agent_events) AS r USING (raw_event_id)
),
keyed AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_timestamp, job_id, agent_id, job_event_name ORDER BY batch, raw_event_id) AS r
        FROM c WHERE job_id IS NOT NULL AND agent_id IS NOT NULL AND job_event_name IS NOT NULL
    ) WHERE r = 1
)
SELECT * FROM agent_events_clean
UNION ALL
SELECT * EXCLUDE (raw_event_id, ingested_at, batch) FROM keyed AS k
WHERE NOT EXISTS (
    SELECT 1 FROM agent_events_clean AS x
    WHERE x.event_timestamp = k.event_timestamp AND x.job_id = k.job_id AND x.agent_id = k.agent_id
      AND x.job_event_name = k.job_event_name)
UNION ALL
SELECT * EXCLUDE (raw_event_id, ingested_at, batch) FROM c WHERE job_id IS NULL OR agent_id IS NULL OR job_event_name IS NULL
