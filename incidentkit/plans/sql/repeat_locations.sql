WITH incidents AS (
    SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured
    FROM incidents_raw
)
SELECT state, city, address,
       COUNT(DISTINCT incident_id) AS n_incidents,
       MIN(CAST(incident_ts AS DATE)) AS first_date,
       MAX(CAST(incident_ts AS DATE)) AS last_date
FROM incidents
WHERE state IS NOT NULL AND city IS NOT NULL AND address IS NOT NULL
GROUP BY state, city, address
HAVING COUNT(DISTINCT incident_id) >= 2
