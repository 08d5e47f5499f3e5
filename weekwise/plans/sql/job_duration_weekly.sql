-- Per week of first start: completed jobs and nearest-rank median and 90th percentile run times.
WITH d AS (
    SELECT c.week_id, j.duration_s,
        row_number() OVER (PARTITION BY c.week_id ORDER BY j.duration_s) AS r,
        count(*) OVER (PARTITION BY c.week_id) AS n
    FROM {{job_lifecycle}} AS j
    JOIN {{dim_calendar}} AS c ON c.full_date = CAST(j.first_start_at AS DATE)
    WHERE j.duration_s IS NOT NULL
)
SELECT
    week_id,
    CAST(max(n) AS BIGINT) AS completed_jobs,
    CAST(max(CASE WHEN r = (n + 1) // 2 THEN duration_s END) AS BIGINT) AS median_duration_s,
    CAST(max(CASE WHEN r = (9 * n + 9) // 10 THEN duration_s END) AS BIGINT) AS p90_duration_s
FROM d
GROUP BY week_id
