SELECT 'usage_events' AS table_name, 'subscriber_id' AS column_name, 'subscribers' AS parent_table,
       count(*) FILTER (WHERE x.subscriber_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.subscriber_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.subscriber_id <> '' AND x.subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> '')) AS unknown_rows
FROM usage_events x
UNION ALL
SELECT 'billing' AS table_name, 'subscriber_id' AS column_name, 'subscribers' AS parent_table,
       count(*) FILTER (WHERE x.subscriber_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.subscriber_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.subscriber_id <> '' AND x.subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> '')) AS unknown_rows
FROM billing x
UNION ALL
SELECT 'payments' AS table_name, 'subscriber_id' AS column_name, 'subscribers' AS parent_table,
       count(*) FILTER (WHERE x.subscriber_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.subscriber_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.subscriber_id <> '' AND x.subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> '')) AS unknown_rows
FROM payments x
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscriber_id' AS column_name, 'subscribers' AS parent_table,
       count(*) FILTER (WHERE x.subscriber_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.subscriber_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.subscriber_id <> '' AND x.subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> '')) AS unknown_rows
FROM subscriptions x
UNION ALL
SELECT 'usage_events' AS table_name, 'tariff_code' AS column_name, 'tariffs' AS parent_table,
       count(*) FILTER (WHERE x.tariff_code IS NULL) AS null_rows, count(*) FILTER (WHERE x.tariff_code = '') AS blank_rows,
       count(*) FILTER (WHERE x.tariff_code <> '' AND x.tariff_code NOT IN (SELECT tariff_code FROM tariffs WHERE tariff_code IS NOT NULL AND tariff_code <> '')) AS unknown_rows
FROM usage_events x
UNION ALL
SELECT 'billing' AS table_name, 'tariff_code' AS column_name, 'tariffs' AS parent_table,
       count(*) FILTER (WHERE x.tariff_code IS NULL) AS null_rows, count(*) FILTER (WHERE x.tariff_code = '') AS blank_rows,
       count(*) FILTER (WHERE x.tariff_code <> '' AND x.tariff_code NOT IN (SELECT tariff_code FROM tariffs WHERE tariff_code IS NOT NULL AND tariff_code <> '')) AS unknown_rows
FROM billing x
UNION ALL
SELECT 'subscriptions' AS table_name, 'tariff_code' AS column_name, 'tariffs' AS parent_table,
       count(*) FILTER (WHERE x.tariff_code IS NULL) AS null_rows, count(*) FILTER (WHERE x.tariff_code = '') AS blank_rows,
       count(*) FILTER (WHERE x.tariff_code <> '' AND x.tariff_code NOT IN (SELECT tariff_code FROM tariffs WHERE tariff_code IS NOT NULL AND tariff_code <> '')) AS unknown_rows
FROM subscriptions x
UNION ALL
SELECT 'usage_events' AS table_name, 'service_code' AS column_name, 'services' AS parent_table,
       count(*) FILTER (WHERE x.service_code IS NULL) AS null_rows, count(*) FILTER (WHERE x.service_code = '') AS blank_rows,
       count(*) FILTER (WHERE x.service_code <> '' AND x.service_code NOT IN (SELECT service_code FROM services WHERE service_code IS NOT NULL AND service_code <> '')) AS unknown_rows
FROM usage_events x
UNION ALL
SELECT 'payments' AS table_name, 'channel_code' AS column_name, 'channels' AS parent_table,
       count(*) FILTER (WHERE x.channel_code IS NULL) AS null_rows, count(*) FILTER (WHERE x.channel_code = '') AS blank_rows,
       count(*) FILTER (WHERE x.channel_code <> '' AND x.channel_code NOT IN (SELECT channel_code FROM channels WHERE channel_code IS NOT NULL AND channel_code <> '')) AS unknown_rows
FROM payments x
UNION ALL
SELECT 'usage_events' AS table_name, 'cell_id' AS column_name, 'cell_sites' AS parent_table,
       count(*) FILTER (WHERE x.cell_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.cell_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.cell_id <> '' AND x.cell_id NOT IN (SELECT cell_id FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '')) AS unknown_rows
FROM usage_events x
UNION ALL
SELECT 'network_kpi' AS table_name, 'cell_id' AS column_name, 'cell_sites' AS parent_table,
       count(*) FILTER (WHERE x.cell_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.cell_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.cell_id <> '' AND x.cell_id NOT IN (SELECT cell_id FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '')) AS unknown_rows
FROM network_kpi x
UNION ALL
SELECT 'outage_windows' AS table_name, 'cell_id' AS column_name, 'cell_sites' AS parent_table,
       count(*) FILTER (WHERE x.cell_id IS NULL) AS null_rows, count(*) FILTER (WHERE x.cell_id = '') AS blank_rows,
       count(*) FILTER (WHERE x.cell_id <> '' AND x.cell_id NOT IN (SELECT cell_id FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '')) AS unknown_rows
FROM outage_windows x
