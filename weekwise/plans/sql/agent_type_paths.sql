-- Jobs per ordered path of agent types (by first appearance, ties by name), with completions.
WITH firsts AS (
    SELECT job_id, agent_type, min(event_timestamp) AS first_at
    FROM agent_events_clean WHERE job_id IS NOT NULL AND agent_type IS NOT NULL
    GROUP BY job_id, agent_type
),
paths AS (
    SELECT job_id, string_agg(agent_type, '>' ORDER BY first_at, agent_type) AS path FROM firsts GROUP BY job_id
),
jobs AS (
    SELECT job_id, coalesce(bool_or(is_job_complete), false) AS done
    FROM agent_events_clean WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT coalesce(p.path, '') AS path, CAST(count(*) AS BIGINT) AS jobs, CAST(count(*) FILTER (WHERE j.done) AS BIGINT) AS completed_jobs
FROM jobs AS j LEFT JOIN paths AS p USING (job_id)
GROUP BY 1
