-- Every job of either table: its outcome beside its metered lines.
WITH lines AS (
    SELECT job_id,
        sum(CAST(metered_amount AS HUGEINT)) FILTER (agent_type IS NOT DISTINCT FROM 'transformation') AS transformed,
        sum(CAST(metered_amount AS HUGEINT)) FILTER (agent_type IS DISTINCT FROM 'transformation') AS other
    FROM agent_loc WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT job_id, account_id, coalesce(events, 0) AS events, final_state,
    CAST(coalesce(transformed, 0) AS DECIMAL(38, 0)) AS loc_transformed, CAST(coalesce(other, 0) AS DECIMAL(38, 0)) AS loc_other
FROM {{job_lifecycle}} FULL JOIN lines USING (job_id)
