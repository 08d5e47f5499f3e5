-- Invalid lines of files not yet landed, per feed, file and first failing reason.
WITH ev AS (
    SELECT DISTINCT ON (source_file, line_no) *
    FROM event_drops
    WHERE source_file NOT IN (SELECT source_file FROM raw_agent_events WHERE source_file IS NOT NULL)
),
lc AS (
    SELECT DISTINCT ON (source_file, line_no) *
    FROM loc_drops
    WHERE source_file NOT IN (SELECT source_file FROM raw_agent_loc WHERE source_file IS NOT NULL)
),
ev_reason AS (
    SELECT source_file,
        CASE WHEN NOT coalesce(regexp_full_match(trim(event_timestamp), '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'), false)
                  OR TRY_CAST(replace(trim(event_timestamp), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
             WHEN length(account_id) > 20 OR length(job_id) > 50 OR length(agent_id) > 50 OR length(job_status) > 50
                  OR length(agent_type) > 50 OR length(job_event_name) > 100 THEN 'too_long'
        END AS reason
    FROM ev
),
lc_reason AS (
    SELECT source_file,
        CASE WHEN NOT coalesce(regexp_full_match(trim(event_timestamp), '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'), false)
                  OR TRY_CAST(replace(trim(event_timestamp), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
             WHEN metered_amount IS NOT NULL AND trim(metered_amount) <> ''
                  AND (NOT regexp_full_match(trim(metered_amount), '-?\d+') OR TRY_CAST(trim(metered_amount) AS BIGINT) IS NULL)
                  THEN 'bad_amount'
             WHEN length(job_id) > 50 OR length(agent_id) > 50 OR length(agent_type) > 50 THEN 'too_long'
        END AS reason
    FROM lc
)
SELECT 'event_drops' AS feed, source_file, reason, CAST(count(*) AS BIGINT) AS lines FROM ev_reason WHERE reason IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'loc_drops', source_file, reason, CAST(count(*) AS BIGINT) FROM lc_reason WHERE reason IS NOT NULL GROUP BY 2, 3
