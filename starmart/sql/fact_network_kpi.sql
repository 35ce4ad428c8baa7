WITH cel AS (SELECT * FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> ''),
fk AS (
  SELECT k.kpi_ts, k.cell_id, COALESCE(k.traffic_mb, 0) AS traffic_mb,
         COALESCE(k.call_attempts, 0) AS call_attempts, COALESCE(k.call_successes, 0) AS call_successes,
         COALESCE(k.call_drops, 0) AS call_drops,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_successes) * ((2 * abs(100 * k.call_successes) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS success_ratio,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_drops) * ((2 * abs(100 * k.call_drops) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS drop_ratio
  FROM network_kpi k JOIN cel c ON k.cell_id = c.cell_id)
SELECT CAST(year(kpi_ts) * 10000 + month(kpi_ts) * 100 + day(kpi_ts) AS INTEGER) AS date_key,
       CAST(hour(kpi_ts) * 10000 AS INTEGER) AS time_key, cell_id, CAST(traffic_mb AS DECIMAL(18,4)) AS traffic_mb,
       call_attempts, call_successes, call_drops, success_ratio, drop_ratio
FROM fk
