WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, CAST(month(incident_ts) AS INTEGER) AS month, COUNT(*) AS n FROM incidents GROUP BY 1, 2),
t AS (SELECT state, month, n, SUM(n) OVER (PARTITION BY state) AS total FROM c)
SELECT state, month, n AS number_incidents,
       CAST(CAST((20000 * n + total) // (2 * total) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
         AS state_share_percentage
FROM t ORDER BY state NULLS FIRST, month NULLS FIRST
