WITH years AS (SELECT * FROM (VALUES (2019), (2020), (2021), (2022)) AS t(year)),
missing AS (
  SELECT y.year, s.state_name
  FROM years y, (SELECT DISTINCT state_name FROM states) s
  WHERE s.state_name NOT IN (
    SELECT r.state FROM incidents_raw r WHERE year(r.incident_ts) = y.year))
SELECT state_name AS state, CAST(year AS INTEGER) AS year,
       CAST(0 AS BIGINT) AS total_incidents, CAST(0 AS BIGINT) AS total_killed,
       CAST(0 AS BIGINT) AS total_injured, CAST(0 AS BIGINT) AS total_ck,
       CAST(0 AS BIGINT) AS total_ci, CAST(0 AS BIGINT) AS total_tk, CAST(0 AS BIGINT) AS total_ti
FROM missing
