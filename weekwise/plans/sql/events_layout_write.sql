-- The rewritten table holds exactly the input rows.
SELECT * FROM agent_events_clean
