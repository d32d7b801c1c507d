WITH incidents AS (
    SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured
    FROM incidents_raw
)
SELECT incident_id,
       COUNT(*) AS n_versions,
       list_filter([
        CASE WHEN COUNT(DISTINCT incident_ts) + MAX(CASE WHEN incident_ts IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'incident_ts' END,
        CASE WHEN COUNT(DISTINCT state) + MAX(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'state' END,
        CASE WHEN COUNT(DISTINCT city) + MAX(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'city' END,
        CASE WHEN COUNT(DISTINCT address) + MAX(CASE WHEN address IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'address' END,
        CASE WHEN COUNT(DISTINCT n_killed) + MAX(CASE WHEN n_killed IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'n_killed' END,
        CASE WHEN COUNT(DISTINCT n_injured) + MAX(CASE WHEN n_injured IS NULL THEN 1 ELSE 0 END) > 1
             THEN 'n_injured' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM incidents
GROUP BY incident_id
HAVING COUNT(*) >= 2
