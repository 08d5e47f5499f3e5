-- Distinct jobs and accounts over the calendar's last-four-weeks window of each reporting week.
WITH weeks AS (
    SELECT DISTINCT week_id, last_4_weeks_start_date AS window_start, last_4_weeks_end_date AS window_end
    FROM {{dim_calendar}}
    WHERE week_end_date < DATE '2026-02-01' AND week_id >= 202401
)
SELECT
    w.week_id, w.window_start, w.window_end,
    CAST(count(DISTINCT CASE WHEN e.is_job_start THEN e.job_id END) AS BIGINT) AS jobs_started,
    CAST(count(DISTINCT CASE WHEN e.is_job_complete THEN e.job_id END) AS BIGINT) AS jobs_completed,
    CAST(count(DISTINCT e.account_id) AS BIGINT) AS active_accounts
FROM weeks AS w
LEFT JOIN agent_events_clean AS e ON e.event_date BETWEEN w.window_start AND w.window_end
GROUP BY w.week_id, w.window_start, w.window_end
