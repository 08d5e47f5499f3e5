-- Jobs started per series row and the change against the previous row.
SELECT week_id, year, jobs_started,
    CAST(CASE WHEN p <> 0 THEN sign(s - p) * ((2000 * abs(s - p) + p) // (2 * p)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS jobs_started_pct
FROM (
    SELECT week_id, year, jobs_started, CAST(jobs_started AS HUGEINT) AS s,
        lag(CAST(jobs_started AS HUGEINT)) OVER (ORDER BY week_id, year) AS p
    FROM {{weekly_metrics}}
)
