-- Exact distinct active accounts in the 7 and 28 days up to each day and since 1 January.
WITH seen AS (SELECT DISTINCT account_id, event_date AS d FROM agent_events_clean WHERE account_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-07', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day,
    CAST(count(DISTINCT account_id) FILTER (d > day - 7) AS DOUBLE) AS accounts_7d,
    CAST(count(DISTINCT account_id) FILTER (d > day - 28) AS DOUBLE) AS accounts_28d,
    CAST(count(DISTINCT account_id) FILTER (year(d) = year(day)) AS DOUBLE) AS accounts_ytd
FROM days LEFT JOIN seen ON d <= day AND (d > day - 28 OR year(d) = year(day)) GROUP BY day
