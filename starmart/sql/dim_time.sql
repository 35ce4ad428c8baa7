WITH t AS (
  SELECT hour(event_ts) AS h, minute(event_ts) AS m FROM usage_events
  UNION SELECT hour(op_ts), minute(op_ts) FROM billing
  UNION SELECT hour(payment_ts), minute(payment_ts) FROM payments
  UNION SELECT hour(kpi_ts), 0 FROM network_kpi)
SELECT CAST(h * 10000 + m * 100 AS INTEGER) AS time_key, printf('%02d:%02d:00', h, m) AS full_time,
       CAST(h AS SMALLINT) AS hour, CAST(m AS SMALLINT) AS minute, CAST(0 AS SMALLINT) AS second
FROM t
