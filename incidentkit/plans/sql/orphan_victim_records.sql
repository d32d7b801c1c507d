WITH victims AS (
    SELECT 'children_killed' AS source, incident_id, n_killed AS n_victims FROM children_killed
    UNION ALL
    SELECT 'children_injured', incident_id, n_injured FROM children_injured
    UNION ALL
    SELECT 'teens_killed', incident_id, n_killed FROM teens_killed
    UNION ALL
    SELECT 'teens_injured', incident_id, n_injured FROM teens_injured
)
SELECT source, incident_id, n_victims
FROM victims v
WHERE NOT EXISTS (SELECT 1 FROM incidents_raw r WHERE r.incident_id = v.incident_id)
