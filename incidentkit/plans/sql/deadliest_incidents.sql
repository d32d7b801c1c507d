WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n_killed DESC, n_injured DESC NULLS LAST,
        incident_id NULLS FIRST, incident_ts NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
        address NULLS FIRST) AS rk
      FROM incidents WHERE n_killed IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS incident_rank, incident_id, incident_ts, state, city, address, n_killed, n_injured
FROM r WHERE rk <= 100 ORDER BY rk
