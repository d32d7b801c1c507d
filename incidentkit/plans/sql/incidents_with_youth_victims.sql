WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
ck AS (SELECT incident_id, SUM(coalesce(n_killed, 0)) AS v FROM children_killed GROUP BY 1),
ci AS (SELECT incident_id, SUM(coalesce(n_injured, 0)) AS v FROM children_injured GROUP BY 1),
tk AS (SELECT incident_id, SUM(coalesce(n_killed, 0)) AS v FROM teens_killed GROUP BY 1),
ti AS (SELECT incident_id, SUM(coalesce(n_injured, 0)) AS v FROM teens_injured GROUP BY 1)
SELECT i.incident_id, i.incident_ts, i.state, i.city,
       CAST(coalesce(ck.v, 0) AS BIGINT) AS children_killed, CAST(coalesce(ci.v, 0) AS BIGINT) AS children_injured,
       CAST(coalesce(tk.v, 0) AS BIGINT) AS teens_killed, CAST(coalesce(ti.v, 0) AS BIGINT) AS teens_injured
FROM incidents i
LEFT JOIN ck ON i.incident_id = ck.incident_id LEFT JOIN ci ON i.incident_id = ci.incident_id
LEFT JOIN tk ON i.incident_id = tk.incident_id LEFT JOIN ti ON i.incident_id = ti.incident_id
WHERE coalesce(ck.v, 0) > 0 OR coalesce(ci.v, 0) > 0 OR coalesce(tk.v, 0) > 0 OR coalesce(ti.v, 0) > 0
