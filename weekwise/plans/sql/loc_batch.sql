-- Latest readings shaped as rows of the latest-amount table.
SELECT job_id, agent_id, agent_type, metered_amount, CAST(event_timestamp AS DATE) AS event_date,
    CAST(year(event_timestamp) * 10000 + month(event_timestamp) * 100 + day(event_timestamp) AS INTEGER) AS date_key
FROM {{latest_reading_per_key}}
