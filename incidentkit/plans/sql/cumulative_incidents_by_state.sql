WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, CAST(year(incident_ts) AS INTEGER) AS year, CAST(month(incident_ts) AS INTEGER) AS month,
             COUNT(*) AS n FROM incidents WHERE incident_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT state, year, month, n AS number_incidents,
       CAST(SUM(n) OVER (PARTITION BY state ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_incidents
FROM c ORDER BY state NULLS FIRST, year, month
