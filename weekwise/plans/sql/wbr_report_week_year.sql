-- The review on the week-year basis: every building block reads the week-year spine.
SELECT * FROM {{wbr_report:report_spine=report_spine_week_year}}
