WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw)
SELECT state, MIN(CAST(incident_ts AS DATE)) AS first_date, MAX(CAST(incident_ts AS DATE)) AS last_date,
       COUNT(DISTINCT year(incident_ts)) AS n_years, COUNT(*) AS number_incidents
FROM incidents WHERE incident_ts IS NOT NULL GROUP BY state
