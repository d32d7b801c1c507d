WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, COUNT(*) AS n FROM incidents WHERE state IS NOT NULL GROUP BY state),
names AS (SELECT DISTINCT state_name FROM states),
loose AS (SELECT lower(regexp_replace(state_name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS k,
                 MIN(state_name) AS matched_name FROM names GROUP BY 1)
SELECT c.state, c.n AS number_incidents, l.matched_name
FROM c LEFT JOIN loose l ON lower(regexp_replace(c.state, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) = l.k
WHERE c.state NOT IN (SELECT state_name FROM names)
