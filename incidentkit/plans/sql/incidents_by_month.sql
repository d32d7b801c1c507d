WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT COUNT(*) AS number_incidents, CAST(month(incident_ts) AS INTEGER) AS month
FROM incidents GROUP BY 2 ORDER BY 1 DESC, 2 NULLS FIRST
