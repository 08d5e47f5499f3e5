-- The default reporting calendar, 2020-01-01 to 2035-12-31. Weeks run from Sunday to Saturday and are named by their Sunday: its year, then its number among
-- that year's Sundays. A look-back is the week that starts 7, 28 or 364 days earlier, if the calendar reaches back that far.
WITH weeks AS (
    SELECT CAST(s AS DATE) AS sunday, CAST(strftime(s, '%Y%U') AS INTEGER) AS id
    FROM generate_series(TIMESTAMP '2019-12-29', TIMESTAMP '2035-12-30', INTERVAL 7 DAY) AS g(s)
),
days AS (SELECT sunday, id, CAST(n AS INTEGER) AS n, sunday + CAST(n AS INTEGER) AS d FROM weeks CROSS JOIN range(7) AS r(n))
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    d AS full_date,
    CAST(year(d) AS INTEGER) AS year,
    CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day,
    format('{:<9}', dayname(d)) AS day_name,
    n AS weekday,
    n % 6 = 0 AS is_weekend,
    days.id AS week_id, days.sunday AS week_start_date, days.sunday + 6 AS week_end_date,
    one.id AS last_1_week_id, one.sunday AS last_1_week_start_date, one.sunday + 6 AS last_1_week_end_date,
    four.id AS last_4_weeks_start_week_id, four.sunday AS last_4_weeks_start_date, one.sunday + 6 AS last_4_weeks_end_date,
    CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS last_month_start_date,
    last_day(d - INTERVAL 1 MONTH) AS last_month_end_date,
    past.id AS last_year_week_id, past.sunday AS last_year_start_date, past.sunday + 6 AS last_year_end_date
FROM days
LEFT JOIN weeks AS one ON one.sunday = days.sunday - 7
LEFT JOIN weeks AS four ON four.sunday = days.sunday - 28
LEFT JOIN weeks AS past ON past.sunday = days.sunday - 364
WHERE d BETWEEN DATE '2020-01-01' AND DATE '2035-12-31'
