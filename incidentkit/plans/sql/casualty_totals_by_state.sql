WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT state, COUNT(*) AS number_incidents,
       CAST(SUM(n_killed) AS BIGINT) AS total_killed, CAST(SUM(n_injured) AS BIGINT) AS total_injured,
       CAST(coalesce(SUM(n_killed), 0) + coalesce(SUM(n_injured), 0) AS BIGINT) AS total_casualties
FROM incidents GROUP BY state ORDER BY total_casualties DESC, state NULLS FIRST
