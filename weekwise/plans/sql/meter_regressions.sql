-- Keys whose running meter went down: readings, drops, largest drop and last amount.
SELECT job_id, agent_type,
    CAST(count(*) AS BIGINT) AS readings,
    CAST(count(*) FILTER (WHERE increment < 0) AS BIGINT) AS drops,
    CAST(max(CASE WHEN increment < 0 THEN -increment END) AS DECIMAL(38, 0)) AS max_drop,
    arg_max(metered_amount, (event_timestamp, raw_loc_id)) AS last_amount
FROM {{meter_increments}}
GROUP BY job_id, agent_type
HAVING count(*) FILTER (WHERE increment < 0) > 0
