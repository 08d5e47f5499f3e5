-- The accounts whose weekly value differs from the week before, the largest change first.
WITH votes AS (SELECT job_id, account_id, count(*) AS n FROM agent_events_clean WHERE account_id IS NOT NULL GROUP BY ALL),
owner AS (SELECT job_id, arg_min(account_id, (-n, account_id)) AS account_id FROM votes GROUP BY job_id),
dated AS (
    SELECT week_id, week_start, owner.account_id, job_id, is_job_start, is_job_complete
    FROM agent_events_clean JOIN {{report_spine_week_year}} USING (date_key) LEFT JOIN owner USING (job_id)
    WHERE job_id IS NOT NULL
),
code AS (SELECT job_id, sum(CAST(metered_amount AS HUGEINT)) AS lines FROM agent_loc WHERE agent_type = 'transformation' GROUP BY job_id),
vals AS (
    SELECT week_start, account_id, 'job_started' AS metric_type, count(DISTINCT job_id) AS v FROM dated WHERE is_job_start GROUP BY ALL
    UNION ALL SELECT week_start, account_id, 'job_completed', count(DISTINCT job_id) FROM dated WHERE is_job_complete GROUP BY ALL
    UNION ALL SELECT week_start, account_id, 'loc', sum(lines) FROM dated JOIN code USING (job_id) GROUP BY ALL
),
both_weeks AS (
    SELECT week_start, account_id, metric_type, v, 0 AS p FROM vals
    UNION ALL SELECT CAST(week_start + INTERVAL 7 DAY AS DATE), account_id, metric_type, 0, v FROM vals
),
compared AS (SELECT week_start, account_id, metric_type, sum(v) AS v, sum(p) AS p FROM both_weeks GROUP BY ALL HAVING sum(v) != sum(p)),
weeks AS (SELECT DISTINCT week_id, week_start FROM {{report_spine_week_year}})
SELECT
    week_id, metric_type, account_id,
    CAST(v AS DECIMAL(38, 0)) AS value, CAST(p AS DECIMAL(38, 0)) AS prev_value, CAST(v - p AS DECIMAL(38, 0)) AS change,
    row_number() OVER (PARTITION BY week_id, metric_type ORDER BY abs(v - p) DESC, account_id NULLS LAST) AS driver_rank
FROM compared JOIN weeks USING (week_start)
WHERE week_start > (SELECT min(week_start) FROM weeks)
