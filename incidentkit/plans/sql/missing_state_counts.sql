WITH years AS (SELECT * FROM (VALUES (2019), (2020), (2021), (2022)) AS t(year)),
missing AS (
  SELECT y.year, s.state_name
  FROM years y, (SELECT DISTINCT state_name FROM states) s
  WHERE s.state_name NOT IN (
    SELECT r.state FROM incidents_raw r WHERE year(r.incident_ts) = y.year))
SELECT CAST(y.year AS INTEGER) AS year,
       CAST((SELECT COUNT(*) FROM missing m WHERE m.year = y.year) AS BIGINT) AS n_missing
FROM years y ORDER BY 1
