-- Per agent, runs of events at most 30 minutes apart, numbered by a running count of gaps.
WITH ev AS (
    SELECT agent_id, job_id, event_timestamp,
        CASE WHEN lag(event_timestamp) OVER w IS NULL
               OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
    FROM agent_events_clean
    WHERE agent_id IS NOT NULL
    WINDOW w AS (PARTITION BY agent_id ORDER BY event_timestamp)
),
s AS (
    SELECT *, sum(brk) OVER (PARTITION BY agent_id ORDER BY event_timestamp, brk DESC ROWS UNBOUNDED PRECEDING) AS session
    FROM ev
)
SELECT agent_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs
FROM s
GROUP BY agent_id, session
