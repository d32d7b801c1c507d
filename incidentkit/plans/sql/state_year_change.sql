WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, CAST(year(incident_ts) AS INTEGER) AS year, COUNT(*) AS n FROM incidents
      WHERE state IS NOT NULL AND incident_ts IS NOT NULL GROUP BY 1, 2)
SELECT a.state, a.year, a.n AS number_incidents, CAST(coalesce(b.n, 0) AS BIGINT) AS previous_incidents,
       CAST(a.n - coalesce(b.n, 0) AS BIGINT) AS change
FROM c a LEFT JOIN c b ON a.state = b.state AND b.year = a.year - 1
ORDER BY a.state, a.year
