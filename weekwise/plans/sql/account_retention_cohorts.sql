-- Weekly cohorts of first-seen accounts and how many are active k = 0..12 weeks later.
WITH weeks AS (
    SELECT week_id, week_start_date, week_end_date, row_number() OVER (ORDER BY week_start_date) AS idx
    FROM (SELECT DISTINCT week_id, week_start_date, week_end_date FROM {{dim_calendar}})
),
aw AS (
    SELECT DISTINCT e.account_id, w.idx
    FROM agent_events_clean AS e
    JOIN {{dim_calendar}} AS c ON c.full_date = e.event_date
    JOIN weeks AS w ON w.week_id = c.week_id
    WHERE e.account_id IS NOT NULL
),
firsts AS (SELECT account_id, min(idx) AS cohort_idx FROM aw GROUP BY account_id),
cohorts AS (
    SELECT f.cohort_idx, w.week_id AS cohort_week_id, count(*) AS cohort_size
    FROM firsts AS f JOIN weeks AS w ON w.idx = f.cohort_idx
    WHERE w.week_id >= 202401 AND w.week_end_date < DATE '2026-02-01'
    GROUP BY f.cohort_idx, w.week_id
),
grid AS (
    SELECT c.*, k.k AS weeks_after
    FROM cohorts AS c, range(0, 13) AS k(k)
    JOIN weeks AS wk ON wk.idx = c.cohort_idx + k.k
    WHERE wk.week_end_date < DATE '2026-02-01'
)
SELECT
    g.cohort_week_id,
    CAST(g.weeks_after AS INTEGER) AS weeks_after,
    CAST(g.cohort_size AS BIGINT) AS cohort_size,
    CAST((SELECT count(*) FROM aw JOIN firsts AS f USING (account_id)
          WHERE f.cohort_idx = g.cohort_idx AND aw.idx = g.cohort_idx + g.weeks_after) AS BIGINT) AS active_accounts
FROM grid AS g
