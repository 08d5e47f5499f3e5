-- Each cleaned event with every latest-amount row of its job, or NULLs when there is none.
SELECT e.account_id, e.job_id, e.event_timestamp, e.job_event_name, e.date_key,
    l.agent_type AS loc_agent_type, l.metered_amount
FROM agent_events_clean AS e
LEFT JOIN agent_loc AS l ON l.job_id = e.job_id
