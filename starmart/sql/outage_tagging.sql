SELECT k.kpi_id, k.kpi_ts, k.cell_id, count(w.outage_id) > 0 AS in_outage, count(w.outage_id) AS outage_count
FROM (SELECT *, row_number() OVER () AS _rid FROM network_kpi) k
LEFT JOIN outage_windows w ON k.cell_id = w.cell_id AND w.start_ts <= k.kpi_ts AND (w.end_ts IS NULL OR k.kpi_ts <= w.end_ts)
GROUP BY k._rid, k.kpi_id, k.kpi_ts, k.cell_id
