WITH incidents AS (
    SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured
    FROM incidents_raw
)
SELECT state,
       CAST(SUM(CASE WHEN n_killed IS NULL OR n_injured IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_missing,
       CAST(SUM(CASE WHEN n_killed < 0 OR n_injured < 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_negative,
       COUNT(*) AS n_incidents
FROM incidents
GROUP BY state
HAVING SUM(CASE WHEN n_killed IS NULL OR n_injured IS NULL THEN 1 ELSE 0 END) > 0
    OR SUM(CASE WHEN n_killed < 0 OR n_injured < 0 THEN 1 ELSE 0 END) > 0
