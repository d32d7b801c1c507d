WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT n_killed + n_injured AS total_shot, COUNT(*) AS number_incidents FROM incidents
WHERE n_killed IS NOT NULL AND n_injured IS NOT NULL GROUP BY 1 ORDER BY 1
