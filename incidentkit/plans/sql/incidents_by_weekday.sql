WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT CAST(isodow(incident_ts) AS INTEGER) AS weekday, COUNT(*) AS number_incidents
FROM incidents GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
