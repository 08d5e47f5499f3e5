-- Per calendar week: landed events and how many landed after the week had closed.
SELECT
    c.week_id,
    CAST(count(*) AS BIGINT) AS landed_rows,
    CAST(count(*) FILTER (WHERE e.ingested_at IS NULL) AS BIGINT) AS unknown_rows,
    CAST(count(*) FILTER (WHERE e.ingested_at >= CAST(c.week_end_date + 1 AS TIMESTAMP)) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE e.ingested_at >= CAST(c.week_end_date AS TIMESTAMP) + INTERVAL 28 DAY) AS BIGINT) AS very_late_rows,
    CAST(max((lag_us - ((lag_us % 86400000000) + 86400000000) % 86400000000) // 86400000000) AS BIGINT) AS max_lag_days
FROM (
    SELECT *, CAST(date_diff('microsecond', event_timestamp, ingested_at) AS HUGEINT) AS lag_us FROM raw_agent_events
) AS e
JOIN {{dim_calendar}} AS c ON c.full_date = CAST(e.event_timestamp AS DATE)
GROUP BY c.week_id
