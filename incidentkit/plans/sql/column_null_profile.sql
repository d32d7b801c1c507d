SELECT 'incident_id' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(incident_id) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(incident_id) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'incident_ts' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(incident_ts) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(incident_ts) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'state' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(state) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(state) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'city' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(city) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(city) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'address' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(address) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(address) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'n_killed' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(n_killed) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(n_killed) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'n_injured' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(n_injured) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(n_injured) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
UNION ALL
SELECT 'reported_at' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT(reported_at) AS n_null,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(reported_at) AS DOUBLE) / COUNT(*) END AS null_fraction
FROM incidents_raw
