-- Per account, month and cleaned agent type: jobs with readings and the lines of code that their meters counted.
WITH votes AS (SELECT job_id, account_id, count(*) AS n FROM raw_agent_events WHERE account_id IS NOT NULL GROUP BY ALL),
owner AS (SELECT job_id, arg_min(account_id, (-n, account_id)) AS account_id FROM votes GROUP BY job_id)
SELECT
    account_id,
    CAST(date_trunc('month', event_timestamp) AS DATE) AS month_start,
    agent_type,
    count(DISTINCT job_id) AS jobs,
    CAST(sum(CAST(coalesce(increment, metered_amount) AS HUGEINT)) AS DECIMAL(38, 0)) AS loc_used
FROM {{meter_increments}} LEFT JOIN owner USING (job_id)
WHERE job_id IS NOT NULL
GROUP BY ALL
