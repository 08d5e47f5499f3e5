-- Each raw agent type spelling of either table with its cleaned type and rows per table.
WITH e AS (SELECT agent_type AS raw_type, count(*) AS n FROM raw_agent_events GROUP BY agent_type),
     l AS (SELECT agent_type AS raw_type, count(*) AS n FROM raw_agent_loc GROUP BY agent_type)
SELECT
    CASE WHEN e.n IS NOT NULL THEN e.raw_type ELSE l.raw_type END AS raw_type,
    CASE WHEN lower(trim(CASE WHEN e.n IS NOT NULL THEN e.raw_type ELSE l.raw_type END)) = 'transfomration'
         THEN 'transformation'
         ELSE lower(trim(CASE WHEN e.n IS NOT NULL THEN e.raw_type ELSE l.raw_type END)) END AS clean_type,
    CAST(coalesce(e.n, 0) AS BIGINT) AS event_rows,
    CAST(coalesce(l.n, 0) AS BIGINT) AS reading_rows
FROM e FULL OUTER JOIN l ON e.raw_type IS NOT DISTINCT FROM l.raw_type
