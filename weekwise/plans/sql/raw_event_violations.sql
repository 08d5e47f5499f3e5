-- Rows of the landed event table breaking each declared constraint.
SELECT 'not_null' AS rule, 'raw_event_id' AS column_name, CAST(count(*) FILTER (WHERE raw_event_id IS NULL) AS BIGINT) AS violations FROM raw_agent_events
UNION ALL SELECT 'not_null', 'event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'account_id', CAST(count(*) FILTER (WHERE length(account_id) > 20) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'job_id', CAST(count(*) FILTER (WHERE length(job_id) > 50) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'agent_id', CAST(count(*) FILTER (WHERE length(agent_id) > 50) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'job_status', CAST(count(*) FILTER (WHERE length(job_status) > 50) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'agent_type', CAST(count(*) FILTER (WHERE length(agent_type) > 50) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'job_event_name', CAST(count(*) FILTER (WHERE length(job_event_name) > 100) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'max_length', 'source_file', CAST(count(*) FILTER (WHERE length(source_file) > 255) AS BIGINT) FROM raw_agent_events
UNION ALL SELECT 'primary_key', 'raw_event_id', CAST(coalesce(sum(n), 0) AS BIGINT)
    FROM (SELECT count(*) AS n FROM raw_agent_events WHERE raw_event_id IS NOT NULL GROUP BY raw_event_id HAVING count(*) > 1)
