WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
sums AS (
  SELECT CAST(year(incident_ts) AS INTEGER) AS year, state,
         SUM(n_killed) AS sk, COUNT(n_killed) AS ck, SUM(n_injured) AS si, COUNT(n_injured) AS ci
  FROM incidents GROUP BY 1, 2)
SELECT year, state,
       CASE WHEN ck > 0 THEN CAST(CAST(sign(sk) * ((200 * abs(sk) + ck) // (2 * ck)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_killed,
       CASE WHEN ci > 0 THEN CAST(CAST(sign(si) * ((200 * abs(si) + ci) // (2 * ci)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) END AS avg_injured
FROM sums ORDER BY avg_killed DESC NULLS LAST, year NULLS FIRST, state NULLS FIRST
