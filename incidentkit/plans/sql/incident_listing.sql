WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT incident_id, CAST(incident_ts AS DATE) AS incident_date, state, city, n_killed, n_injured
FROM incidents
ORDER BY incident_date NULLS FIRST, state NULLS FIRST
