-- After the whole table has streamed, the latest-amount table equals one batch upsert.
SELECT * FROM {{latest_loc_upsert}}
