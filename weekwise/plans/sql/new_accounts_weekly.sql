-- Per reporting week: active accounts, first-time accounts and returning accounts.
WITH aw AS (
    SELECT DISTINCT e.account_id, c.week_id
    FROM agent_events_clean AS e JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
    WHERE e.account_id IS NOT NULL
),
firsts AS (SELECT account_id, min(week_id) AS week_id FROM aw GROUP BY account_id),
weeks AS (
    SELECT DISTINCT week_id FROM {{dim_calendar}}
    WHERE week_end_date < DATE '2026-02-01' AND week_id >= 202401
)
SELECT
    w.week_id,
    CAST(coalesce(a.n, 0) AS BIGINT) AS active_accounts,
    CAST(coalesce(f.n, 0) AS BIGINT) AS new_accounts,
    CAST(coalesce(a.n, 0) - coalesce(f.n, 0) AS BIGINT) AS returning_accounts
FROM weeks AS w
LEFT JOIN (SELECT week_id, count(*) AS n FROM aw GROUP BY week_id) AS a ON a.week_id = w.week_id
LEFT JOIN (SELECT week_id, count(*) AS n FROM firsts GROUP BY week_id) AS f ON f.week_id = w.week_id
