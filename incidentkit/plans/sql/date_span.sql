SELECT MIN(CAST(incident_ts AS DATE)) AS starting_time, MAX(CAST(incident_ts AS DATE)) AS ending_time
FROM incidents_raw
