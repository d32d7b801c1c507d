WITH incidents AS (SELECT DISTINCT incident_id, incident_ts, state, city, address, n_killed, n_injured FROM incidents_raw),
ck AS (SELECT incident_id, SUM(coalesce(n_killed, 0)) AS v FROM children_killed GROUP BY 1),
ci AS (SELECT incident_id, SUM(coalesce(n_injured, 0)) AS v FROM children_injured GROUP BY 1),
tk AS (SELECT incident_id, SUM(coalesce(n_killed, 0)) AS v FROM teens_killed GROUP BY 1),
ti AS (SELECT incident_id, SUM(coalesce(n_injured, 0)) AS v FROM teens_injured GROUP BY 1),
ids AS (SELECT incident_id FROM ck UNION SELECT incident_id FROM ci UNION SELECT incident_id FROM tk
        UNION SELECT incident_id FROM ti),
youth AS (
  SELECT ids.incident_id, coalesce(ck.v, 0) + coalesce(ci.v, 0) + coalesce(tk.v, 0) + coalesce(ti.v, 0) AS y
  FROM ids LEFT JOIN ck USING (incident_id) LEFT JOIN ci USING (incident_id)
  LEFT JOIN tk USING (incident_id) LEFT JOIN ti USING (incident_id)),
agg AS (
  SELECT i.state, CAST(SUM(coalesce(i.n_killed, 0) + coalesce(i.n_injured, 0)) AS BIGINT) AS total_shot,
         CAST(SUM(coalesce(y.y, 0)) AS BIGINT) AS youth_victims
  FROM incidents i LEFT JOIN youth y ON i.incident_id = y.incident_id GROUP BY i.state)
SELECT state, total_shot, youth_victims,
       CASE WHEN total_shot <> 0 THEN CAST(youth_victims AS DOUBLE) / total_shot END AS youth_share
FROM agg
