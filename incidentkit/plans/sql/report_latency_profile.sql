WITH dated AS (
    SELECT CAST(year(incident_ts) AS INTEGER) AS year,
           CAST(date_diff('day', CAST(incident_ts AS DATE), CAST(reported_at AS DATE)) AS INTEGER) AS delay_days
    FROM incidents_raw
    WHERE incident_ts IS NOT NULL
)
SELECT year,
       COUNT(*) AS n_reports,
       CAST(SUM(CASE WHEN delay_days > 30 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       MAX(delay_days) AS max_delay_days,
       AVG(delay_days) AS mean_delay_days
FROM dated
GROUP BY year
