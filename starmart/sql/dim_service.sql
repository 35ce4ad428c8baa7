-- One row per non-blank service_code, keyed 1, 2, 3, ... in code order (a full refresh numbers from 1).
SELECT CAST(row_number() OVER (ORDER BY service_code) AS INTEGER) AS service_key, service_code, service_name, service_group, is_recurring
FROM services
WHERE service_code IS NOT NULL AND service_code <> ''
