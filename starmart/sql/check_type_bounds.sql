-- Declared lengths in characters, and decimals that must fit decimal(18,4), per feed column.
WITH len(feed_name, column_name, violations) AS (
  SELECT 'subscribers', 'subscriber_id', count(*) FILTER (WHERE length(subscriber_id) > 50) FROM subscribers
  UNION ALL SELECT 'subscribers', 'msisdn', count(*) FILTER (WHERE length(msisdn) > 20) FROM subscribers
  UNION ALL SELECT 'subscribers', 'customer_type', count(*) FILTER (WHERE length(customer_type) > 30) FROM subscribers
  UNION ALL SELECT 'subscribers', 'segment', count(*) FILTER (WHERE length(segment) > 50) FROM subscribers
  UNION ALL SELECT 'subscribers', 'status', count(*) FILTER (WHERE length(status) > 30) FROM subscribers
  UNION ALL SELECT 'subscribers', 'country', count(*) FILTER (WHERE length(country) > 100) FROM subscribers
  UNION ALL SELECT 'subscribers', 'region', count(*) FILTER (WHERE length(region) > 100) FROM subscribers
  UNION ALL SELECT 'subscribers', 'city', count(*) FILTER (WHERE length(city) > 100) FROM subscribers
  UNION ALL SELECT 'tariffs', 'tariff_code', count(*) FILTER (WHERE length(tariff_code) > 50) FROM tariffs
  UNION ALL SELECT 'tariffs', 'tariff_name', count(*) FILTER (WHERE length(tariff_name) > 200) FROM tariffs
  UNION ALL SELECT 'tariffs', 'tariff_type', count(*) FILTER (WHERE length(tariff_type) > 50) FROM tariffs
  UNION ALL SELECT 'services', 'service_code', count(*) FILTER (WHERE length(service_code) > 50) FROM services
  UNION ALL SELECT 'services', 'service_name', count(*) FILTER (WHERE length(service_name) > 200) FROM services
  UNION ALL SELECT 'services', 'service_group', count(*) FILTER (WHERE length(service_group) > 100) FROM services
  UNION ALL SELECT 'channels', 'channel_code', count(*) FILTER (WHERE length(channel_code) > 50) FROM channels
  UNION ALL SELECT 'channels', 'channel_name', count(*) FILTER (WHERE length(channel_name) > 200) FROM channels
  UNION ALL SELECT 'channels', 'channel_type', count(*) FILTER (WHERE length(channel_type) > 50) FROM channels
  UNION ALL SELECT 'cell_sites', 'cell_id', count(*) FILTER (WHERE length(cell_id) > 50) FROM cell_sites
  UNION ALL SELECT 'cell_sites', 'country', count(*) FILTER (WHERE length(country) > 100) FROM cell_sites
  UNION ALL SELECT 'cell_sites', 'region', count(*) FILTER (WHERE length(region) > 100) FROM cell_sites
  UNION ALL SELECT 'cell_sites', 'city', count(*) FILTER (WHERE length(city) > 100) FROM cell_sites
  UNION ALL SELECT 'cell_sites', 'technology', count(*) FILTER (WHERE length(technology) > 10) FROM cell_sites
  UNION ALL SELECT 'cell_sites', 'site_name', count(*) FILTER (WHERE length(site_name) > 200) FROM cell_sites
  UNION ALL SELECT 'usage_events', 'event_id', count(*) FILTER (WHERE length(event_id) > 64) FROM usage_events
  UNION ALL SELECT 'usage_events', 'subscriber_id', count(*) FILTER (WHERE length(subscriber_id) > 50) FROM usage_events
  UNION ALL SELECT 'usage_events', 'tariff_code', count(*) FILTER (WHERE length(tariff_code) > 50) FROM usage_events
  UNION ALL SELECT 'usage_events', 'service_code', count(*) FILTER (WHERE length(service_code) > 50) FROM usage_events
  UNION ALL SELECT 'usage_events', 'cell_id', count(*) FILTER (WHERE length(cell_id) > 50) FROM usage_events
  UNION ALL SELECT 'billing', 'billing_id', count(*) FILTER (WHERE length(billing_id) > 64) FROM billing
  UNION ALL SELECT 'billing', 'subscriber_id', count(*) FILTER (WHERE length(subscriber_id) > 50) FROM billing
  UNION ALL SELECT 'billing', 'tariff_code', count(*) FILTER (WHERE length(tariff_code) > 50) FROM billing
  UNION ALL SELECT 'billing', 'charge_type', count(*) FILTER (WHERE length(charge_type) > 50) FROM billing
  UNION ALL SELECT 'billing', 'description', count(*) FILTER (WHERE length(description) > 500) FROM billing
  UNION ALL SELECT 'payments', 'payment_id', count(*) FILTER (WHERE length(payment_id) > 64) FROM payments
  UNION ALL SELECT 'payments', 'subscriber_id', count(*) FILTER (WHERE length(subscriber_id) > 50) FROM payments
  UNION ALL SELECT 'payments', 'channel_code', count(*) FILTER (WHERE length(channel_code) > 50) FROM payments
  UNION ALL SELECT 'payments', 'payment_method', count(*) FILTER (WHERE length(payment_method) > 50) FROM payments
  UNION ALL SELECT 'payments', 'status', count(*) FILTER (WHERE length(status) > 30) FROM payments
  UNION ALL SELECT 'network_kpi', 'kpi_id', count(*) FILTER (WHERE length(kpi_id) > 64) FROM network_kpi
  UNION ALL SELECT 'network_kpi', 'cell_id', count(*) FILTER (WHERE length(cell_id) > 50) FROM network_kpi),
dec(feed_name, column_name, violations) AS (
  SELECT 'usage_events', 'traffic_mb', count(*) FILTER (WHERE traffic_mb IS NOT NULL AND TRY_CAST(traffic_mb AS DECIMAL(18,4)) IS NULL) FROM usage_events
  UNION ALL SELECT 'usage_events', 'units', count(*) FILTER (WHERE units IS NOT NULL AND TRY_CAST(units AS DECIMAL(18,4)) IS NULL) FROM usage_events
  UNION ALL SELECT 'usage_events', 'revenue_amount', count(*) FILTER (WHERE revenue_amount IS NOT NULL AND TRY_CAST(revenue_amount AS DECIMAL(18,4)) IS NULL) FROM usage_events
  UNION ALL SELECT 'billing', 'amount', count(*) FILTER (WHERE amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(18,4)) IS NULL) FROM billing
  UNION ALL SELECT 'payments', 'amount', count(*) FILTER (WHERE amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(18,4)) IS NULL) FROM payments
  UNION ALL SELECT 'network_kpi', 'traffic_mb', count(*) FILTER (WHERE traffic_mb IS NOT NULL AND TRY_CAST(traffic_mb AS DECIMAL(18,4)) IS NULL) FROM network_kpi)
SELECT feed_name, column_name, CAST(violations AS BIGINT) AS violations FROM len
UNION ALL
SELECT feed_name, column_name, CAST(violations AS BIGINT) AS violations FROM dec
