WITH years AS (SELECT * FROM (VALUES (2019), (2020), (2021), (2022)) AS t(year)),
missing AS (
  SELECT y.year, s.state_name
  FROM years y, (SELECT DISTINCT state_name FROM states) s
  WHERE s.state_name NOT IN (
    SELECT r.state FROM incidents_raw r WHERE year(r.incident_ts) = y.year))
SELECT CAST(year AS INTEGER) AS year, state_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY state_name) AS INTEGER) AS rownum
FROM missing ORDER BY year, rownum
