WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
card(tariff_code, per_mb, per_min, per_sms) AS (VALUES
  ('T01', 0.0090, 0.650, 0.300), ('T02', 0.0115, 1.000, 0.325), ('T03', 0.0095, 0.775, 0.290),
  ('T04', 0.0055, 0.575, 0.250), ('T05', 0.0150, 1.300, 0.400), ('T06', 0.0135, 1.450, 0.425),
  ('T07', 0.0070, 0.500, 0.225), ('T08', 0.0210, 1.800, 0.575)),
seg(segment, intensity) AS (VALUES ('Mass', 1.0), ('Youth', 1.2), ('Premium', 1.7), ('Business', 2.0)),
us AS (SELECT subscriber_id, min(segment) AS segment FROM subs GROUP BY 1),
rated AS (
  SELECT u.*, CAST(CASE
      WHEN u.service_code = 'VOICE' THEN CAST(sign(CAST(CAST(u.call_duration_sec * CAST(c.per_min AS DECIMAL(8,4)) * CAST(COALESCE(g.intensity, 1.0) AS DECIMAL(3,1)) * CAST(CAST(([0.85, 0.90, 1.00, 0.95, 1.05, 1.10, 1.15, 1.20, 1.05, 1.10, 1.15, 1.35])[month(u.event_ts)] AS DECIMAL(4,2)) * CASE year(u.event_ts) WHEN 2024 THEN CAST(0.85 AS DECIMAL(4,2)) WHEN 2025 THEN CAST(1.00 AS DECIMAL(4,2)) WHEN 2026 THEN CAST(1.20 AS DECIMAL(4,2)) ELSE CAST(1 AS DECIMAL(4,2)) END AS DECIMAL(8,4)) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) * ((2 * abs(CAST(CAST(u.call_duration_sec * CAST(c.per_min AS DECIMAL(8,4)) * CAST(COALESCE(g.intensity, 1.0) AS DECIMAL(3,1)) * CAST(CAST(([0.85, 0.90, 1.00, 0.95, 1.05, 1.10, 1.15, 1.20, 1.05, 1.10, 1.15, 1.35])[month(u.event_ts)] AS DECIMAL(4,2)) * CASE year(u.event_ts) WHEN 2024 THEN CAST(0.85 AS DECIMAL(4,2)) WHEN 2025 THEN CAST(1.00 AS DECIMAL(4,2)) WHEN 2026 THEN CAST(1.20 AS DECIMAL(4,2)) ELSE CAST(1 AS DECIMAL(4,2)) END AS DECIMAL(8,4)) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)) * 10000 + CAST(60000000000 AS HUGEINT)) // (2 * CAST(60000000000 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))
      WHEN u.service_code = 'SMS' THEN round(u.units * CAST(c.per_sms AS DECIMAL(8,4)), 4)
      WHEN u.service_code = 'DATA' THEN round(u.traffic_mb * CAST(c.per_mb AS DECIMAL(8,4))
           * CASE WHEN year(u.event_ts) = 2025 AND month(u.event_ts) = 4 THEN CAST(0.85 AS DECIMAL(4,2)) ELSE CAST(1 AS DECIMAL(4,2)) END, 4)
      END AS DECIMAL(18,4)) AS rated_amount
  FROM usage_events u LEFT JOIN card c ON u.tariff_code = c.tariff_code
  LEFT JOIN us s ON u.subscriber_id = s.subscriber_id LEFT JOIN seg g ON s.segment = g.segment)
SELECT event_id, event_ts, subscriber_id, tariff_code, service_code, rated_amount FROM rated
