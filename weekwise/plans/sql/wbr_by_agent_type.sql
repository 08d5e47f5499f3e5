-- The long report per agent type: four metric rows per series row of each type.
-- LOC figures are in thousands (rounded half away from zero); its percentages are unscaled.
SELECT m.agent_type, w.week_id, w.week_start, m.metric_type, m.t1w, m.t1w_pct, m.t4w, m.t4w_pct, m.ytd, m.ytd_pct
FROM (
    SELECT agent_type, week_id, year, 'job_started' AS metric_type,
        CAST(t1w_jobs_started AS DECIMAL(38, 1)) AS t1w, t1w_jobs_started_pct AS t1w_pct,
        CAST(t4w_jobs_started AS DECIMAL(38, 1)) AS t4w, t4w_jobs_started_pct AS t4w_pct,
        CAST(ytd_jobs_started AS DECIMAL(38, 1)) AS ytd, CAST(NULL AS DECIMAL(38, 1)) AS ytd_pct
    FROM {{weekly_comparisons_by_agent_type}}
    UNION ALL
    SELECT agent_type, week_id, year, 'job_completed',
        CAST(t1w_jobs_completed AS DECIMAL(38, 1)), t1w_jobs_completed_pct,
        CAST(t4w_jobs_completed AS DECIMAL(38, 1)), t4w_jobs_completed_pct,
        CAST(ytd_jobs_completed AS DECIMAL(38, 1)), CAST(NULL AS DECIMAL(38, 1))
    FROM {{weekly_comparisons_by_agent_type}}
    UNION ALL
    SELECT agent_type, week_id, year, 'active_account',
        CAST(t1w_active_accounts AS DECIMAL(38, 1)), t1w_active_accounts_pct,
        CAST(NULL AS DECIMAL(38, 1)), CAST(NULL AS DECIMAL(38, 1)),
        CAST(ytd_active_accounts AS DECIMAL(38, 1)), CAST(NULL AS DECIMAL(38, 1))
    FROM {{weekly_comparisons_by_agent_type}}
    UNION ALL
    SELECT agent_type, week_id, year, 'loc',
        CAST(sign(t1w_loc_transformed) * ((20 * abs(CAST(t1w_loc_transformed AS HUGEINT)) + 1000) // 2000) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)),
        t1w_loc_pct,
        CAST(sign(t4w_loc_transformed) * ((20 * abs(CAST(t4w_loc_transformed AS HUGEINT)) + 1000) // 2000) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)),
        t4w_loc_pct,
        CAST(sign(ytd_loc_transformed) * ((20 * abs(CAST(ytd_loc_transformed AS HUGEINT)) + 1000) // 2000) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)),
        CAST(NULL AS DECIMAL(38, 1))
    FROM {{weekly_comparisons_by_agent_type}}
) AS m
JOIN (SELECT DISTINCT week_id, week_start FROM {{report_spine}}) AS w ON w.week_id = m.week_id
ORDER BY m.agent_type, w.week_id DESC, m.metric_type
