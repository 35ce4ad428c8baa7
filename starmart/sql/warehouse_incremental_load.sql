WITH first_ids AS (SELECT subscriber_id FROM subscribers WHERE subscriber_id <> ''),
later_ids AS (SELECT subscriber_id FROM first_ids UNION SELECT subscriber_id FROM subscriber_updates WHERE subscriber_id <> ''),
events AS (
  SELECT 'fact_usage' AS table_name, event_ts AS ts, subscriber_id FROM usage_events WHERE service_code IN (SELECT service_code FROM services WHERE service_code <> '')
  UNION ALL SELECT 'fact_billing', op_ts, subscriber_id FROM billing
  UNION ALL SELECT 'fact_payment', payment_ts, subscriber_id FROM payments),
kept AS (
  SELECT table_name, ts >= TIMESTAMP '2026-12-01' AS late FROM events
  WHERE subscriber_id IN (SELECT subscriber_id FROM first_ids) OR (ts >= TIMESTAMP '2026-12-01' AND subscriber_id IN (SELECT subscriber_id FROM later_ids))
  UNION ALL
  SELECT 'fact_network_kpi', kpi_ts >= TIMESTAMP '2026-12-01' FROM network_kpi WHERE cell_id IN (SELECT cell_id FROM cell_sites WHERE cell_id <> ''))
SELECT table_name, count(*) FILTER (NOT late) AS rows_before, count(*) FILTER (late) AS rows_added, count(*) AS rows_after FROM kept GROUP BY table_name
