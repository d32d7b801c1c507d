SELECT incident_id, incident_ts, state, city, address, n_killed, n_injured, reported_at,
       CAST(date_diff('day', CAST(incident_ts AS DATE), CAST(reported_at AS DATE)) AS INTEGER) AS delay_days
FROM incidents_raw
WHERE incident_ts IS NOT NULL
  AND date_diff('day', CAST(incident_ts AS DATE), CAST(reported_at AS DATE)) > 30
