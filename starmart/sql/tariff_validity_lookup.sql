SELECT event_id, event_ts, u.tariff_code, t.tariff_code AS code_tariff, v.tariff_code AS valid_tariff, v.tariff_name AS valid_tariff_name,
       t.tariff_code IS NOT NULL AND v.tariff_code IS NULL AS outside_validity
FROM usage_events u
LEFT JOIN tariffs t ON u.tariff_code = t.tariff_code AND t.tariff_code <> ''
LEFT JOIN tariffs v ON u.tariff_code = v.tariff_code AND v.tariff_code <> ''
     AND CAST(event_ts AS DATE) BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
