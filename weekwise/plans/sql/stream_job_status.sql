-- Per job: its newest event (ties to the highest raw_event_id), cleaned status and name, and row count.
SELECT job_id, event_timestamp AS last_event_at,
    CASE lower(trim(job_status))
        WHEN 'create' THEN 'created' WHEN 'creating' THEN 'created'
        WHEN 'start' THEN 'started' WHEN 'starting' THEN 'started'
        WHEN 'stopping' THEN 'stopped'
        ELSE lower(trim(job_status)) END AS job_status,
    lower(trim(job_event_name)) AS job_event_name,
    CAST(n AS BIGINT) AS events
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_timestamp DESC, raw_event_id DESC) AS r,
        count(*) OVER (PARTITION BY job_id) AS n
    FROM raw_agent_events WHERE job_id IS NOT NULL
) WHERE r = 1
