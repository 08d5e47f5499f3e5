-- Error signatures: first line, lower-cased, digit runs as '#', trimmed, first 120 characters.
WITH s AS (
    SELECT job_id, event_timestamp,
        substring(
            regexp_replace(
                regexp_replace(lower(replace(regexp_extract(error_message, '^([^\r\n]*)', 1), 'İ', 'i' || chr(775))), '[0-9]+', '#', 'g'),
                '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g'),
            1, 120) AS signature
    FROM agent_events_clean
    WHERE error_message IS NOT NULL
)
SELECT signature, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM s
WHERE signature <> ''
GROUP BY signature
