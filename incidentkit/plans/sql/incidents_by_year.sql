WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT COUNT(*) AS number_incidents, CAST(year(incident_ts) AS INTEGER) AS year
FROM incidents GROUP BY 2 ORDER BY 1, 2 NULLS FIRST
