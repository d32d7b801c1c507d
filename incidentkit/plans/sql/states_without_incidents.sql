SELECT DISTINCT state_name FROM states
WHERE state_name NOT IN (SELECT state FROM incidents_raw)
