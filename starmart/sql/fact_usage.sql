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
  LEFT JOIN cel c ON u.cell_id = c.cell_id)
SELECT CAST(year(event_ts) * 10000 + month(event_ts) * 100 + day(event_ts) AS INTEGER) AS date_key,
       CAST(hour(event_ts) * 10000 + minute(event_ts) * 100 AS INTEGER) AS time_key,
       subscriber_id, tariff_code, service_code, cell_id, CAST(call_duration_sec AS INTEGER) AS call_duration_sec,
       CAST(traffic_mb AS DECIMAL(18,4)) AS traffic_mb, CAST(units AS DECIMAL(18,4)) AS units,
       CAST(revenue_amount AS DECIMAL(18,4)) AS revenue_amount
FROM fu
