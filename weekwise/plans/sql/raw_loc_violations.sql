-- Rows of the landed reading table breaking each declared constraint.
SELECT 'not_null' AS rule, 'raw_loc_id' AS column_name, CAST(count(*) FILTER (WHERE raw_loc_id IS NULL) AS BIGINT) AS violations FROM raw_agent_loc
UNION ALL SELECT 'not_null', 'event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM raw_agent_loc
UNION ALL SELECT 'max_length', 'job_id', CAST(count(*) FILTER (WHERE length(job_id) > 50) AS BIGINT) FROM raw_agent_loc
UNION ALL SELECT 'max_length', 'agent_id', CAST(count(*) FILTER (WHERE length(agent_id) > 50) AS BIGINT) FROM raw_agent_loc
UNION ALL SELECT 'max_length', 'agent_type', CAST(count(*) FILTER (WHERE length(agent_type) > 50) AS BIGINT) FROM raw_agent_loc
UNION ALL SELECT 'max_length', 'source_file', CAST(count(*) FILTER (WHERE length(source_file) > 255) AS BIGINT) FROM raw_agent_loc
UNION ALL SELECT 'primary_key', 'raw_loc_id', CAST(coalesce(sum(n), 0) AS BIGINT)
    FROM (SELECT count(*) AS n FROM raw_agent_loc WHERE raw_loc_id IS NOT NULL GROUP BY raw_loc_id HAVING count(*) > 1)
