WITH w AS (SELECT *, COALESCE(end_ts, (SELECT max(kpi_ts) FROM network_kpi)) AS until FROM outage_windows),
u AS (SELECT w.outage_id, count(u.event_id) AS usage_events, count(DISTINCT u.subscriber_id) AS subscribers
      FROM w LEFT JOIN usage_events u ON u.cell_id = w.cell_id AND u.event_ts BETWEEN w.start_ts AND w.until GROUP BY 1),
r AS (SELECT w.outage_id, count(k.kpi_id) AS readings, CAST(COALESCE(sum(COALESCE(k.call_drops, 0)), 0) AS BIGINT) AS dropped_calls
      FROM w LEFT JOIN network_kpi k ON k.cell_id = w.cell_id AND k.kpi_ts BETWEEN w.start_ts AND w.until GROUP BY 1)
SELECT w.outage_id, w.cell_id, w.start_ts, w.end_ts, u.usage_events, u.subscribers, r.readings, r.dropped_calls
FROM w JOIN u ON w.outage_id = u.outage_id JOIN r ON w.outage_id = r.outage_id
