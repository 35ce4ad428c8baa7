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
  LEFT JOIN cel c ON u.cell_id = c.cell_id),
g AS (
  SELECT year(event_ts) AS y, month(event_ts) AS m, COALESCE(tariff_name, 'UNKNOWN') AS tariff_name,
         COALESCE(segment, 'UNKNOWN') AS segment, count(DISTINCT subscriber_id) AS n,
         CAST(sum(revenue_amount) AS DECIMAL(28,4)) AS r
  FROM fu GROUP BY ALL)
SELECT CAST(y AS SMALLINT) AS year, CAST(m AS SMALLINT) AS month, tariff_name, segment,
       n AS active_subscribers, r AS total_revenue, CAST(CAST(sign(CAST((r) * 10000 AS HUGEINT)) * ((2 * abs(CAST((r) * 10000 AS HUGEINT)) + (n) * 1) // (2 * (n) * 1)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) AS arpu
FROM g
