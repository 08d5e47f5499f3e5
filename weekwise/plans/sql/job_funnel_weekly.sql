-- Per calendar week of a job's first event: jobs, created, started, completed and failed.
SELECT c.week_id,
    CAST(count(*) AS BIGINT) AS jobs,
    CAST(count(j.created_at) AS BIGINT) AS created,
    CAST(count(j.first_start_at) AS BIGINT) AS started,
    CAST(count(*) FILTER (WHERE j.final_state = 'completed') AS BIGINT) AS completed,
    CAST(count(*) FILTER (WHERE j.final_state = 'failed') AS BIGINT) AS failed
FROM {{job_lifecycle}} AS j
JOIN (SELECT job_id, min(event_timestamp) AS first_at FROM agent_events_clean WHERE job_id IS NOT NULL GROUP BY job_id) AS f USING (job_id)
JOIN {{dim_calendar}} AS c ON c.full_date = CAST(f.first_at AS DATE)
GROUP BY c.week_id
