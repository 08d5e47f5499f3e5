-- Per month, the ten accounts with the most transformed lines of code of their jobs' latest amounts.
WITH job_account AS (
    SELECT job_id, account_id FROM (
        SELECT job_id, account_id, row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, account_id) AS r
        FROM agent_events_clean WHERE job_id IS NOT NULL AND account_id IS NOT NULL
        GROUP BY job_id, account_id
    ) WHERE r = 1
),
per AS (
    SELECT CAST(date_trunc('month', l.event_date) AS DATE) AS month_start, ja.account_id,
        sum(CAST(l.metered_amount AS HUGEINT)) AS loc, count(*) AS jobs
    FROM agent_loc AS l JOIN job_account AS ja ON ja.job_id = l.job_id
    WHERE l.agent_type = 'transformation'
    GROUP BY 1, 2
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, account_id, CAST(loc AS DECIMAL(38, 0)) AS loc_transformed, CAST(jobs AS BIGINT) AS jobs
FROM (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY loc DESC, account_id) AS rank FROM per)
WHERE rank <= 10
