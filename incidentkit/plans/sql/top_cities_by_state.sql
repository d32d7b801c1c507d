WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, city, COUNT(*) AS n FROM incidents GROUP BY state, city),
r AS (SELECT state, city, n, ROW_NUMBER() OVER (PARTITION BY state ORDER BY n DESC, city NULLS FIRST) AS rk FROM c)
SELECT state, CAST(rk AS INTEGER) AS city_rank, city, n AS number_incidents FROM r WHERE rk <= 5
