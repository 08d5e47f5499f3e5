-- Spine days of completed weeks with the series year taken from the week's Sunday.
SELECT date_key, full_date, week_id, week_start_date AS week_start, week_end_date,
    CAST(year(week_start_date) AS INTEGER) AS year
FROM {{dim_calendar}} AS c
WHERE week_end_date < DATE '2026-02-01' AND week_id >= 202401
