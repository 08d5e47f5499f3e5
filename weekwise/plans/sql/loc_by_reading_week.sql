-- Transformed lines of code per series row, each latest-amount row once in the row of its own date.
SELECT w.week_id, w.year,
    CAST(coalesce(sum(CAST(l.metered_amount AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS loc_transformed,
    CAST(count(l.date_key) AS BIGINT) AS readings
FROM {{report_spine}} AS w
LEFT JOIN agent_loc AS l ON l.date_key = w.date_key AND l.agent_type = 'transformation'
GROUP BY w.week_id, w.year
