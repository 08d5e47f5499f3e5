-- Per table, the rows that name account 318264507, or that name none and belong to one of its jobs.
WITH owners AS (
    SELECT lower(job_id) AS job, account_id FROM raw_agent_events
    UNION ALL SELECT lower(job_id), account_id FROM agent_events_clean UNION ALL SELECT lower(job_id), account_id FROM event_drops
),
jobs AS (
    SELECT job FROM owners WHERE job IS NOT NULL AND account_id IS NOT NULL GROUP BY job
    HAVING 2 * count(*) FILTER (ltrim(regexp_extract(account_id, '[0-9]+'), '0') = '318264507') > count(*)
),
every AS (
    SELECT 'raw_agent_events' AS table_name, account_id, job_id FROM raw_agent_events
    UNION ALL SELECT 'raw_agent_loc', NULL, job_id FROM raw_agent_loc
    UNION ALL SELECT 'agent_events_clean', account_id, job_id FROM agent_events_clean
    UNION ALL SELECT 'agent_loc', NULL, job_id FROM agent_loc
    UNION ALL SELECT 'event_drops', account_id, job_id FROM event_drops
    UNION ALL SELECT 'loc_drops', NULL, job_id FROM loc_drops
),
marked AS (
    SELECT table_name, CASE WHEN account_id IS NULL THEN coalesce(lower(job_id) IN (SELECT job FROM jobs), false)
        ELSE ltrim(regexp_extract(account_id, '[0-9]+'), '0') = '318264507' END AS gone
    FROM every
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS erased_rows, count(*) FILTER (NOT gone) AS kept_rows FROM marked GROUP BY table_name
