-- T1W, T4W and YTD measures over the weekly KPI series ordered by (week_id, year).
-- Ratios are rounded once, half away from zero, from exact integer arithmetic:
-- tenths = sign * ((20 * |num| + |den|) // (2 * |den|)).
SELECT
    week_id,
    year,
    CAST(s AS BIGINT) AS t1w_jobs_started,
    CAST(c AS BIGINT) AS t1w_jobs_completed,
    CAST(a AS BIGINT) AS t1w_active_accounts,
    CAST(l AS DECIMAL(38, 0)) AS t1w_loc_transformed,
    CAST(r10 AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_success_rate_pct,
    CAST(CASE WHEN s_prev <> 0 THEN sign(s - s_prev) * sign(s_prev) * ((2000 * abs(s - s_prev) + abs(s_prev)) // (2 * abs(s_prev))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_jobs_started_pct,
    CAST(CASE WHEN c_prev <> 0 THEN sign(c - c_prev) * sign(c_prev) * ((2000 * abs(c - c_prev) + abs(c_prev)) // (2 * abs(c_prev))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_jobs_completed_pct,
    CAST(CASE WHEN a_prev <> 0 THEN sign(a - a_prev) * sign(a_prev) * ((2000 * abs(a - a_prev) + abs(a_prev)) // (2 * abs(a_prev))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_active_accounts_pct,
    CAST(CASE WHEN l_prev <> 0 THEN sign(l - l_prev) * sign(l_prev) * ((2000 * abs(l - l_prev) + abs(l_prev)) // (2 * abs(l_prev))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_loc_pct,
    CAST(r10 - r10_prev AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t1w_success_delta,
    CAST(s4 AS BIGINT) AS t4w_jobs_started,
    CAST(c4 AS BIGINT) AS t4w_jobs_completed,
    CAST(l4 AS DECIMAL(38, 0)) AS t4w_loc_transformed,
    CAST(sign(r4) * ((2 * abs(r4) + n4) // (2 * n4)) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t4w_success_rate_avg_pct,
    CAST(CASE WHEN s8 <> 0 THEN sign(s4 - s8) * sign(s8) * ((2000 * abs(s4 - s8) + abs(s8)) // (2 * abs(s8))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t4w_jobs_started_pct,
    CAST(CASE WHEN c8 <> 0 THEN sign(c4 - c8) * sign(c8) * ((2000 * abs(c4 - c8) + abs(c8)) // (2 * abs(c8))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t4w_jobs_completed_pct,
    CAST(CASE WHEN l8 <> 0 THEN sign(l4 - l8) * sign(l8) * ((2000 * abs(l4 - l8) + abs(l8)) // (2 * abs(l8))) END AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS t4w_loc_pct,
    CAST(sy AS BIGINT) AS ytd_jobs_started,
    CAST(cy AS BIGINT) AS ytd_jobs_completed,
    CAST(ay AS BIGINT) AS ytd_active_accounts,
    CAST(ly AS DECIMAL(38, 0)) AS ytd_loc_transformed,
    CAST(sign(ry) * ((2 * abs(ry) + ny) // (2 * ny)) AS DECIMAL(38, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS ytd_success_rate_avg_pct
FROM (
    SELECT
        *,
        lag(s) OVER w AS s_prev,
        lag(c) OVER w AS c_prev,
        lag(a) OVER w AS a_prev,
        lag(l) OVER w AS l_prev,
        lag(r10) OVER w AS r10_prev,
        sum(s) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s4,
        sum(c) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS c4,
        sum(l) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS l4,
        sum(r10) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS r4,
        count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n4,
        sum(s) OVER (w ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING) AS s8,
        sum(c) OVER (w ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING) AS c8,
        sum(l) OVER (w ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING) AS l8,
        sum(s) OVER y AS sy,
        sum(c) OVER y AS cy,
        sum(a) OVER y AS ay,
        sum(l) OVER y AS ly,
        sum(r10) OVER y AS ry,
        count(*) OVER y AS ny
    FROM (
        SELECT
            week_id,
            year,
            CAST(jobs_started AS HUGEINT) AS s,
            CAST(jobs_completed AS HUGEINT) AS c,
            CAST(active_accounts_weekly AS HUGEINT) AS a,
            CAST(loc_transformed AS HUGEINT) AS l,
            CAST(success_rate_pct * 10 AS HUGEINT) AS r10
        FROM {{weekly_metrics}}
    )
    WINDOW
        w AS (ORDER BY week_id, year),
        y AS (PARTITION BY year ORDER BY week_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
