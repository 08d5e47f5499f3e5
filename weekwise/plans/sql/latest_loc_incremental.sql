-- Latest-amount table after upserting ingestion-day batches in order. Per batch, the newest reading
-- per (job, cleaned type) wins; a stored key takes the last batch's amount and dates and keeps its
-- agent; a new key keeps the agent of its first batch; each batch inserts its own NULL-keyed rows.
WITH r AS (
    SELECT raw_loc_id, job_id, agent_id, metered_amount, event_timestamp,
        CASE WHEN lower(trim(agent_type)) = 'transfomration' THEN 'transformation' ELSE lower(trim(agent_type)) END AS agent_type,
        coalesce(CAST(ingested_at AS DATE), DATE '9999-12-31') AS batch
    FROM raw_agent_loc WHERE metered_amount IS NOT NULL
),
w AS (
    SELECT job_id, agent_id, agent_type, metered_amount, batch, CAST(event_timestamp AS DATE) AS event_date,
        CAST(year(event_timestamp) * 10000 + month(event_timestamp) * 100 + day(event_timestamp) AS INTEGER) AS date_key
    FROM (
        SELECT *, row_number() OVER (PARTITION BY batch, job_id, agent_type ORDER BY event_timestamp DESC, raw_loc_id DESC) AS rn
        FROM r
    ) WHERE rn = 1
),
k AS (
    SELECT job_id, agent_type,
        arg_min_null(agent_id, batch) AS agent_id,
        arg_max_null(metered_amount, batch) AS metered_amount,
        arg_max_null(event_date, batch) AS event_date,
        arg_max_null(date_key, batch) AS date_key
    FROM w WHERE job_id IS NOT NULL AND agent_type IS NOT NULL
    GROUP BY job_id, agent_type
)
SELECT e.job_id, e.agent_id, e.agent_type,
    coalesce(k.metered_amount, e.metered_amount) AS metered_amount,
    CASE WHEN k.job_id IS NOT NULL THEN k.event_date ELSE e.event_date END AS event_date,
    CASE WHEN k.job_id IS NOT NULL THEN k.date_key ELSE e.date_key END AS date_key
FROM agent_loc AS e
LEFT JOIN k ON k.job_id = e.job_id AND k.agent_type = e.agent_type
UNION ALL
SELECT k.job_id, k.agent_id, k.agent_type, k.metered_amount, k.event_date, k.date_key FROM k
WHERE NOT EXISTS (SELECT 1 FROM agent_loc AS e WHERE e.job_id = k.job_id AND e.agent_type = k.agent_type)
UNION ALL
SELECT job_id, agent_id, agent_type, metered_amount, event_date, date_key FROM w WHERE job_id IS NULL OR agent_type IS NULL
