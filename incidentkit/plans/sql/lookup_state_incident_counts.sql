WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT s.state_name, CAST(coalesce(c.n, 0) AS BIGINT) AS number_incidents
FROM (SELECT DISTINCT state_name FROM states) s
LEFT JOIN (SELECT state, COUNT(*) AS n FROM incidents GROUP BY state) c ON c.state = s.state_name
ORDER BY 2, 1
