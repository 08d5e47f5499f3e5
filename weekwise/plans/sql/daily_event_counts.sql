-- Zero-filled daily events, distinct jobs, accounts and started jobs, 2024-01-01 to 2026-01-31.
SELECT
    c.date_key,
    c.full_date,
    c.is_weekend,
    CAST(count(e.date_key) AS BIGINT) AS events,
    CAST(count(DISTINCT e.job_id) AS BIGINT) AS jobs,
    CAST(count(DISTINCT e.account_id) AS BIGINT) AS accounts,
    CAST(count(DISTINCT CASE WHEN e.is_job_start THEN e.job_id END) AS BIGINT) AS starts
FROM {{dim_calendar}} AS c
LEFT JOIN agent_events_clean AS e ON e.date_key = c.date_key
WHERE c.full_date BETWEEN DATE '2024-01-01' AND DATE '2026-01-31'
GROUP BY c.date_key, c.full_date, c.is_weekend
