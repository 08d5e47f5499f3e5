-- Jobs with readings before their first or after their last cleaned event.
WITH span AS (
    SELECT job_id, min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
    FROM agent_events_clean WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT * FROM (
    SELECT r.job_id, s.first_event_at, s.last_event_at,
        CAST(count(*) AS BIGINT) AS readings,
        CAST(count(*) FILTER (WHERE r.event_timestamp < s.first_event_at) AS BIGINT) AS before_first_event,
        CAST(count(*) FILTER (WHERE r.event_timestamp > s.last_event_at) AS BIGINT) AS after_last_event,
        min(r.event_timestamp) AS first_reading_at,
        max(r.event_timestamp) AS last_reading_at
    FROM raw_agent_loc AS r JOIN span AS s USING (job_id)
    GROUP BY r.job_id, s.first_event_at, s.last_event_at
) WHERE before_first_event > 0 OR after_last_event > 0
