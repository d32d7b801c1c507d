SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured
FROM incidents_raw
