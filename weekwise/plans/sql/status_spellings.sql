-- Each raw job status spelling (NULL as one row) with its standard status and row count.
SELECT
    job_status AS raw_status,
    CASE lower(trim(job_status))
        WHEN 'create' THEN 'created' WHEN 'creating' THEN 'created'
        WHEN 'start' THEN 'started' WHEN 'starting' THEN 'started'
        WHEN 'stopping' THEN 'stopped'
        ELSE lower(trim(job_status))
    END AS clean_status,
    CAST(count(*) AS BIGINT) AS "rows"
FROM raw_agent_events
GROUP BY job_status
