-- Each raw event name with its cleaned form, lifecycle flags (untrimmed test) and row count.
SELECT
    job_event_name AS raw_name,
    lower(trim(job_event_name)) AS clean_name,
    lower(job_event_name) IN ('job_started', 'job start', 'started') AS is_job_start,
    lower(job_event_name) IN ('job_finished', 'job complete', 'completed') AS is_job_complete,
    CAST(count(*) AS BIGINT) AS "rows"
FROM raw_agent_events
GROUP BY job_event_name
