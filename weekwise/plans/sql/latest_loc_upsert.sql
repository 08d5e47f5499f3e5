-- Latest-amount table after the upsert: matched rows take the new amount and dates and keep
-- their agent; unmatched readings are inserted; NULL key parts never match.
SELECT e.job_id, e.agent_id, e.agent_type,
    coalesce(b.metered_amount, e.metered_amount) AS metered_amount,
    CASE WHEN b.job_id IS NOT NULL THEN b.event_date ELSE e.event_date END AS event_date,
    CASE WHEN b.job_id IS NOT NULL THEN b.date_key ELSE e.date_key END AS date_key
FROM agent_loc AS e
LEFT JOIN {{loc_batch}} AS b ON b.job_id = e.job_id AND b.agent_type = e.agent_type
UNION ALL
SELECT b.* FROM {{loc_batch}} AS b
WHERE NOT EXISTS (SELECT 1 FROM agent_loc AS e WHERE e.job_id = b.job_id AND e.agent_type = b.agent_type)
