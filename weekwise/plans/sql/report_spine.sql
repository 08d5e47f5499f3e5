-- Days of completed reporting weeks: weeks ending before 2026-02-01, from week 202401.
SELECT date_key, full_date, week_id, week_start_date AS week_start, week_end_date, year
FROM {{dim_calendar}} AS c
WHERE week_end_date < DATE '2026-02-01' AND week_id >= 202401
