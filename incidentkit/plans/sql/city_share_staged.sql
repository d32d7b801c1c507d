WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
city_counts AS (
  SELECT city, COUNT(*) AS n FROM incidents WHERE state = 'Harrowgate' GROUP BY city),
shares AS (SELECT city, n, SUM(n) OVER () AS total FROM city_counts)
SELECT city, n AS number_incidents,
       CAST(CAST((20000 * n + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
         AS state_incident_percentage,
       CAST(total AS BIGINT) AS state_total_incidents
FROM shares ORDER BY n DESC, city NULLS FIRST
