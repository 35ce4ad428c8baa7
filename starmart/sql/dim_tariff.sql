-- One row per non-blank tariff_code, keyed 1, 2, 3, ... in code order (a full refresh numbers from 1).
SELECT CAST(row_number() OVER (ORDER BY tariff_code) AS INTEGER) AS tariff_key, tariff_code, tariff_name, tariff_type, is_active, valid_from, valid_to
FROM tariffs
WHERE tariff_code IS NOT NULL AND tariff_code <> ''
