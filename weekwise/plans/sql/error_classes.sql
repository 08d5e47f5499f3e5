-- Landed events per cleaned agent type and error class. Full Unicode lower-casing maps a dotted
-- capital I to 'i' plus a combining dot, which DuckDB's lower() does not, so it is spelled out.
SELECT agent_type, error_class, CAST(count(*) AS BIGINT) AS "rows", CAST(count(error) AS BIGINT) AS flagged
FROM (
    SELECT
        CASE WHEN lower(trim(agent_type)) = 'transfomration' THEN 'transformation' ELSE lower(trim(agent_type)) END AS agent_type,
        CASE WHEN error IS NULL THEN 'none'
             WHEN trim(error) = '' THEN 'blank'
             WHEN contains(lower(replace(error, 'İ', 'i' || chr(775))), 'timeout') THEN 'timeout'
             ELSE 'other' END AS error_class,
        error
    FROM raw_agent_events
)
GROUP BY agent_type, error_class
