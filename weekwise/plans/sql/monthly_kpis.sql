-- Monthly distinct started and completed jobs and active accounts, 2024-01 to 2026-01,
-- with the change against the previous calendar month (2023-12 taken from the data too).
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS g(m)
),
counts AS (
    SELECT
        CAST(date_trunc('month', event_date) AS DATE) AS month_start,
        count(DISTINCT CASE WHEN is_job_start THEN job_id END) AS s,
        count(DISTINCT CASE WHEN is_job_complete THEN job_id END) AS c,
        count(DISTINCT account_id) AS a
    FROM agent_events_clean
    GROUP BY 1
),
series AS (
    SELECT m.month_start,
        CAST(coalesce(s, 0) AS HUGEINT) AS s, CAST(coalesce(c, 0) AS HUGEINT) AS c, CAST(coalesce(a, 0) AS HUGEINT) AS a
    FROM months AS m LEFT JOIN counts USING (month_start)
),
lagged AS (
    SELECT *, lag(s) OVER w AS ps, lag(c) OVER w AS pc, lag(a) OVER w AS pa FROM series WINDOW w AS (ORDER BY month_start)
)
SELECT
    month_start,
    CAST(s AS BIGINT) AS jobs_started,
    CAST(CASE WHEN ps <> 0 THEN sign(s - ps) * ((2000 * abs(s - ps) + ps) // (2 * ps)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS jobs_started_mom_pct,
    CAST(c AS BIGINT) AS jobs_completed,
    CAST(CASE WHEN pc <> 0 THEN sign(c - pc) * ((2000 * abs(c - pc) + pc) // (2 * pc)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS jobs_completed_mom_pct,
    CAST(a AS BIGINT) AS active_accounts,
    CAST(CASE WHEN pa <> 0 THEN sign(a - pa) * ((2000 * abs(a - pa) + pa) // (2 * pa)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS active_accounts_mom_pct
FROM lagged
WHERE month_start >= DATE '2024-01-01'
