-- After the whole table has streamed, the cleaned table equals the batch load.
SELECT * FROM {{clean_events}}
