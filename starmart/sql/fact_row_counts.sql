WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
svc AS (SELECT * FROM services WHERE service_code IS NOT NULL AND service_code <> ''),
tar AS (SELECT * FROM tariffs WHERE tariff_code IS NOT NULL AND tariff_code <> ''),
cel AS (SELECT * FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> ''),
fu AS (
  SELECT u.event_ts, u.subscriber_id, t.tariff_code, u.service_code, c.cell_id, s.segment, t.tariff_name,
         COALESCE(u.call_duration_sec, 0) AS call_duration_sec, COALESCE(u.traffic_mb, 0) AS traffic_mb,
         COALESCE(u.units, 0) AS units, COALESCE(u.revenue_amount, 0) AS revenue_amount
  FROM usage_events u
  JOIN subs s ON u.subscriber_id = s.subscriber_id
  JOIN svc v ON u.service_code = v.service_code
  LEFT JOIN tar t ON u.tariff_code = t.tariff_code
  LEFT JOIN cel c ON u.cell_id = c.cell_id), cel2 AS (SELECT * FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> ''),
fk AS (
  SELECT k.kpi_ts, k.cell_id, COALESCE(k.traffic_mb, 0) AS traffic_mb,
         COALESCE(k.call_attempts, 0) AS call_attempts, COALESCE(k.call_successes, 0) AS call_successes,
         COALESCE(k.call_drops, 0) AS call_drops,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_successes) * ((2 * abs(100 * k.call_successes) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS success_ratio,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_drops) * ((2 * abs(100 * k.call_drops) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS drop_ratio
  FROM network_kpi k JOIN cel2 c ON k.cell_id = c.cell_id)
SELECT 'fact_usage' AS table_name, count(*) AS row_count FROM fu
UNION ALL SELECT 'fact_billing', count(*) FROM billing b JOIN subs s ON b.subscriber_id = s.subscriber_id
UNION ALL SELECT 'fact_payment', count(*) FROM payments p JOIN subs s ON p.subscriber_id = s.subscriber_id
UNION ALL SELECT 'fact_network_kpi', count(*) FROM fk
