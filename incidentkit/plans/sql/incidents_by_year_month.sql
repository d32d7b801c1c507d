WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT CAST(year(incident_ts) AS INTEGER) AS year, CAST(month(incident_ts) AS INTEGER) AS month,
       COUNT(*) AS number_incidents
FROM incidents GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
