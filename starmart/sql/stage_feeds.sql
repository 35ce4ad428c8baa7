SELECT 'subscribers' AS feed_name, count(*) AS row_count FROM subscribers
UNION ALL SELECT 'tariffs', count(*) FROM tariffs
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'channels', count(*) FROM channels
UNION ALL SELECT 'cell_sites', count(*) FROM cell_sites
UNION ALL SELECT 'usage_events', count(*) FROM usage_events
UNION ALL SELECT 'billing', count(*) FROM billing
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'network_kpi', count(*) FROM network_kpi
