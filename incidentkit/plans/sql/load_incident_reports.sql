SELECT incident_id, incident_ts, state, city, address, n_killed, n_injured, reported_at
FROM incidents_raw
WHERE incident_id IS NOT NULL
  AND incident_ts IS NOT NULL
  AND NOT COALESCE(n_killed < 0, FALSE)
  AND NOT COALESCE(n_injured < 0, FALSE)
