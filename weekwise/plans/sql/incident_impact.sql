-- Incidents, and by comparing every job with every incident, the jobs that ran through them.
WITH events AS (SELECT * FROM {{clean_events}}),
errors AS (
    SELECT date_trunc('hour', event_timestamp) AS h, count(*) AS n FROM events
    WHERE is_error AND event_timestamp >= '2024-01-07' AND event_timestamp < '2026-02-01' GROUP BY h
),
bad AS (SELECT h, n, h - INTERVAL 1 HOUR * row_number() OVER (ORDER BY h) AS run FROM errors WHERE n * 18144 >= 3 * (SELECT sum(n) FROM errors)),
incidents AS (SELECT min(h) AS a, max(h) + INTERVAL 1 HOUR AS b, sum(n) AS n FROM bad GROUP BY run),
runs AS (
    SELECT job_id, min(event_timestamp) FILTER (is_job_start AND year(event_timestamp) BETWEEN 2020 AND 2035) AS a,
        max(event_timestamp) FILTER (year(event_timestamp) BETWEEN 2020 AND 2035) AS b, coalesce(bool_or(is_job_complete), false) AS done
    FROM events WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT i.a AS started_at, i.b AS ended_at, CAST(i.n AS BIGINT) AS error_events, count(r.job_id) AS running_jobs, count(r.job_id) FILTER (NOT r.done) AS unfinished_jobs
FROM incidents AS i LEFT JOIN runs AS r ON r.a < i.b AND r.b >= i.a GROUP BY ALL
