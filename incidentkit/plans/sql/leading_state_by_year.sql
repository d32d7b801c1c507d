WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT CAST(year(incident_ts) AS INTEGER) AS year, state, COUNT(*) AS n FROM incidents
      WHERE state IS NOT NULL GROUP BY 1, 2)
SELECT year, state, n AS number_incidents FROM c
WHERE n = (SELECT MAX(n) FROM c c2 WHERE c2.year IS NOT DISTINCT FROM c.year)
