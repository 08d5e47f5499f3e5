-- Weekly LOC on the event basis beside the reading basis, with their ratio.
SELECT m.week_id, m.year, m.loc_transformed AS loc_event_basis, r.loc_transformed AS loc_reading_basis, r.readings,
    CASE WHEN r.loc_transformed <> 0 THEN CAST(m.loc_transformed AS DOUBLE) / CAST(r.loc_transformed AS DOUBLE) END AS event_to_reading_ratio
FROM {{weekly_metrics}} AS m
JOIN {{loc_by_reading_week}} AS r USING (week_id, year)
