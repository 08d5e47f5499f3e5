-- Per event day: landed rows, distinct events, repeats and repeated events with differing payloads.
-- A row with a NULL key part is an event of its own.
WITH r AS (
    SELECT
        CAST(event_timestamp AS DATE) AS event_date, event_timestamp, job_id, agent_id,
        lower(trim(job_event_name)) AS name, account_id, job_status, agent_type, error,
        (job_id IS NULL OR agent_id IS NULL OR job_event_name IS NULL) AS unkeyed
    FROM raw_agent_events
),
k AS (
    SELECT event_date, count(*) AS n, count(DISTINCT (account_id, job_status, agent_type, error)) AS variants
    FROM r WHERE NOT unkeyed
    GROUP BY event_date, event_timestamp, job_id, agent_id, name
),
per_day AS (
    SELECT event_date, sum(n) AS landed, count(*) AS events, count(*) FILTER (WHERE n > 1 AND variants > 1) AS conflicting
    FROM k GROUP BY event_date
    UNION ALL
    SELECT event_date, count(*), count(*), 0 FROM r WHERE unkeyed GROUP BY event_date
)
SELECT
    event_date,
    CAST(sum(landed) AS BIGINT) AS landed_rows,
    CAST(sum(events) AS BIGINT) AS distinct_events,
    CAST(sum(landed) - sum(events) AS BIGINT) AS repeat_rows,
    CAST(sum(conflicting) AS BIGINT) AS conflicting_events
FROM per_day
GROUP BY event_date
