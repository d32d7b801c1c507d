WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
c AS (SELECT state, COUNT(*) AS n FROM incidents GROUP BY state),
names AS (SELECT DISTINCT state_name FROM states),
loose AS (SELECT lower(regexp_replace(state_name, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) AS k,
                 MIN(state_name) AS matched_name FROM names GROUP BY 1),
mapped AS (
  SELECT l.matched_name AS state_name, SUM(c.n) AS n FROM c
  LEFT JOIN loose l ON lower(regexp_replace(c.state, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g')) = l.k
  GROUP BY 1),
all_names AS (SELECT state_name FROM names UNION ALL SELECT NULL)
SELECT a.state_name, CAST(coalesce(m.n, 0) AS BIGINT) AS number_incidents
FROM all_names a LEFT JOIN mapped m ON a.state_name IS NOT DISTINCT FROM m.state_name
