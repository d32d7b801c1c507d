WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT CAST(year(incident_ts) AS INTEGER) AS year, state, COUNT(*) AS n FROM incidents GROUP BY 1, 2),
t AS (SELECT year, state, n, SUM(n) OVER (PARTITION BY year) AS total FROM c)
SELECT year, state, n AS number_incidents, CAST(total AS BIGINT) AS year_total_incidents,
       CAST(CAST((20000 * n + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
         AS year_share_percentage
FROM t ORDER BY year NULLS FIRST, n DESC, state NULLS FIRST
