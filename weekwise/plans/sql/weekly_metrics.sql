-- Five KPIs per series row (week and day-year), each stated on its own over the dated events; 0 without events.
WITH spine AS (SELECT * FROM {{report_spine}}),
dated AS (
    SELECT week_id, spine.year, job_id, account_id, is_job_start, is_job_complete
    FROM agent_events_clean JOIN spine USING (date_key)
),
series AS (SELECT DISTINCT week_id, year FROM spine),
started AS (SELECT week_id, year, count(DISTINCT job_id) AS n FROM dated WHERE is_job_start GROUP BY ALL),
completed AS (SELECT week_id, year, count(DISTINCT job_id) AS n FROM dated WHERE is_job_complete GROUP BY ALL),
active AS (SELECT week_id, year, count(DISTINCT account_id) AS n FROM dated GROUP BY ALL),
job_code AS (
    SELECT job_id, sum(CAST(metered_amount AS HUGEINT)) AS lines FROM agent_loc WHERE agent_type = 'transformation' GROUP BY job_id
),
code AS (SELECT week_id, year, sum(CAST(lines AS HUGEINT)) AS n FROM dated JOIN job_code USING (job_id) GROUP BY ALL),
kpis AS (
    SELECT week_id, year, coalesce(started.n, 0) AS s, coalesce(completed.n, 0) AS c, coalesce(active.n, 0) AS a, coalesce(code.n, 0) AS l
    FROM series
    LEFT JOIN started USING (week_id, year)
    LEFT JOIN completed USING (week_id, year)
    LEFT JOIN active USING (week_id, year)
    LEFT JOIN code USING (week_id, year)
)
SELECT
    week_id, year,
    s AS jobs_started, c AS jobs_completed, a AS active_accounts_weekly,
    CAST(l AS DECIMAL(38, 0)) AS loc_transformed,
    -- Tenths of a percent, rounded half up in whole numbers.
    CAST(if(s = 0, 0, (2000 * c + s) // (2 * greatest(s, 1))) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS success_rate_pct
FROM kpis
