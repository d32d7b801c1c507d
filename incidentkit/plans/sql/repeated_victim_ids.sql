WITH victims AS (
    SELECT 'children_killed' AS source, incident_id, n_killed AS n_victims FROM children_killed
    UNION ALL
    SELECT 'children_injured', incident_id, n_injured FROM children_injured
    UNION ALL
    SELECT 'teens_killed', incident_id, n_killed FROM teens_killed
    UNION ALL
    SELECT 'teens_injured', incident_id, n_injured FROM teens_injured
)
SELECT source, incident_id,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT n_victims) AS n_distinct_counts,
       CAST(SUM(n_victims) AS BIGINT) AS total_victims
FROM victims
GROUP BY source, incident_id
HAVING COUNT(*) > 1
