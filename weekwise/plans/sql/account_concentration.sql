-- Per week: events, accounts, busiest account (ties to smallest id), top-1 and top-10 shares.
WITH per AS (
    SELECT c.week_id, e.account_id, count(*) AS n
    FROM agent_events_clean AS e JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
    WHERE e.account_id IS NOT NULL
    GROUP BY c.week_id, e.account_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_id ORDER BY n DESC, account_id) AS r FROM per
)
SELECT
    week_id,
    CAST(sum(n) AS BIGINT) AS events,
    CAST(count(*) AS BIGINT) AS accounts,
    max(CASE WHEN r = 1 THEN account_id END) AS top_account,
    CAST(max(CASE WHEN r = 1 THEN n END) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS top1_share,
    CAST(sum(CASE WHEN r <= 10 THEN n ELSE 0 END) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS top10_share
FROM ranked
GROUP BY week_id
