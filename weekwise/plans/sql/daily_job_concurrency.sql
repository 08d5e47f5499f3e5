-- Per day: jobs that ran, the most at one moment, the first such moment, and the hours that all jobs ran.
WITH runs AS (
    SELECT job_id, min(event_timestamp) FILTER (is_job_start) AS a, max(event_timestamp) AS b
    FROM agent_events_clean
    WHERE job_id IS NOT NULL AND year(event_timestamp) BETWEEN 2020 AND 2035
    GROUP BY job_id HAVING a IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-07', DATE '2026-01-31', INTERVAL 1 DAY)) AS TIMESTAMP) AS d),
present AS (SELECT d, a, b FROM days JOIN runs ON a < d + INTERVAL 1 DAY AND b >= d),
-- The number of running jobs can only be highest at midnight or when one starts.
moments AS (SELECT DISTINCT d, greatest(a, d) AS t FROM present),
running AS (SELECT m.d, m.t, count(*) AS n FROM moments AS m JOIN present AS p ON p.d = m.d AND p.a <= m.t AND p.b >= m.t GROUP BY ALL),
peaks AS (SELECT d, max(n) AS n, arg_min(t, (-n, t)) AS t FROM running GROUP BY d),
totals AS (SELECT d, count(*) AS jobs, sum(epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d))) AS us FROM present GROUP BY d)
SELECT
    CAST(d AS DATE) AS day, coalesce(jobs, 0) AS jobs, coalesce(peaks.n, 0) AS peak_jobs, peaks.t AS peak_at,
    coalesce(us, 0) / 3.6e9 AS run_hours
FROM days LEFT JOIN totals USING (d) LEFT JOIN peaks USING (d)
