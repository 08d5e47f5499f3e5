-- Per week with events: events, weekend events and their share.
SELECT
    c.week_id,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE dayofweek(e.event_date) IN (0, 6)) AS BIGINT) AS weekend_events,
    CAST(count(*) FILTER (WHERE dayofweek(e.event_date) IN (0, 6)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS weekend_share
FROM agent_events_clean AS e
JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
GROUP BY c.week_id
