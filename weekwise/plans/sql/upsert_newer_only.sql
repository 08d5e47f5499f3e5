-- As the upsert, but a matched row changes only when the reading's date is on or after the stored one.
SELECT e.job_id, e.agent_id, e.agent_type,
    CASE WHEN b.event_date >= e.event_date THEN b.metered_amount ELSE e.metered_amount END AS metered_amount,
    CASE WHEN b.event_date >= e.event_date THEN b.event_date ELSE e.event_date END AS event_date,
    CASE WHEN b.event_date >= e.event_date THEN b.date_key ELSE e.date_key END AS date_key
FROM agent_loc AS e
LEFT JOIN {{loc_batch}} AS b ON b.job_id = e.job_id AND b.agent_type = e.agent_type
UNION ALL
SELECT b.* FROM {{loc_batch}} AS b
WHERE NOT EXISTS (SELECT 1 FROM agent_loc AS e WHERE e.job_id = b.job_id AND e.agent_type = b.agent_type)
