WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
observed AS (
    SELECT city, CAST(year(incident_ts) AS INTEGER) AS year,
           CAST(COUNT(*) AS BIGINT) AS total_incidents,
           CAST(SUM(n_killed) AS BIGINT) AS total_killed,
           CAST(SUM(n_injured) AS BIGINT) AS total_injured
    FROM incidents
    WHERE state = 'Harrowgate' AND year(incident_ts) IN (2019, 2020, 2021, 2022)
    GROUP BY 1, 2
),
cities AS (SELECT DISTINCT city FROM observed WHERE city IS NOT NULL),
years AS (SELECT * FROM (VALUES (2019), (2020), (2021), (2022)) AS t(year))
SELECT 'Harrowgate' AS state, city, year, total_incidents, total_killed, total_injured FROM observed
UNION ALL
SELECT 'Harrowgate', c.city, y.year, 0, 0, 0
FROM cities c, years y
WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.city = c.city AND o.year = y.year)
