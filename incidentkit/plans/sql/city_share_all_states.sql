WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
city_counts AS (SELECT state, city, COUNT(*) AS n FROM incidents GROUP BY state, city),
shares AS (SELECT state, city, n, SUM(n) OVER (PARTITION BY state) AS total FROM city_counts)
SELECT state, city, n AS number_incidents,
       CAST(CAST((20000 * n + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
         AS state_incident_percentage,
       CAST(total AS BIGINT) AS state_total_incidents
FROM shares ORDER BY state NULLS FIRST, n DESC, city NULLS FIRST
