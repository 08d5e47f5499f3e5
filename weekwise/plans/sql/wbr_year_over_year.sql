-- Per reporting week: distinct started and completed jobs and active accounts beside the
-- calendar's last-year week (52 weeks back), whose counts come from the data.
WITH counts AS (
    SELECT c.week_id,
        count(DISTINCT CASE WHEN e.is_job_start THEN e.job_id END) AS s,
        count(DISTINCT CASE WHEN e.is_job_complete THEN e.job_id END) AS c,
        count(DISTINCT e.account_id) AS a
    FROM agent_events_clean AS e JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
    GROUP BY c.week_id
),
weeks AS (
    SELECT DISTINCT week_id, last_year_week_id FROM {{dim_calendar}}
    WHERE week_end_date < DATE '2026-02-01' AND week_id >= 202401
),
j AS (
    SELECT w.week_id, w.last_year_week_id AS ly_week_id,
        CAST(coalesce(x.s, 0) AS HUGEINT) AS s, CAST(coalesce(y.s, 0) AS HUGEINT) AS ls,
        CAST(coalesce(x.c, 0) AS HUGEINT) AS c, CAST(coalesce(y.c, 0) AS HUGEINT) AS lc,
        CAST(coalesce(x.a, 0) AS HUGEINT) AS a, CAST(coalesce(y.a, 0) AS HUGEINT) AS la
    FROM weeks AS w
    LEFT JOIN counts AS x ON x.week_id = w.week_id
    LEFT JOIN counts AS y ON y.week_id = w.last_year_week_id
)
SELECT
    week_id, ly_week_id,
    CAST(s AS BIGINT) AS jobs_started, CAST(ls AS BIGINT) AS ly_jobs_started,
    CAST(CASE WHEN ls <> 0 THEN sign(s - ls) * ((2000 * abs(s - ls) + ls) // (2 * ls)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS jobs_started_yoy_pct,
    CAST(c AS BIGINT) AS jobs_completed, CAST(lc AS BIGINT) AS ly_jobs_completed,
    CAST(CASE WHEN lc <> 0 THEN sign(c - lc) * ((2000 * abs(c - lc) + lc) // (2 * lc)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS jobs_completed_yoy_pct,
    CAST(a AS BIGINT) AS active_accounts, CAST(la AS BIGINT) AS ly_active_accounts,
    CAST(CASE WHEN la <> 0 THEN sign(a - la) * ((2000 * abs(a - la) + la) // (2 * la)) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS active_accounts_yoy_pct
FROM j
