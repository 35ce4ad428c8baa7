WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
tar AS (SELECT * FROM tariffs WHERE tariff_code IS NOT NULL AND tariff_code <> '')
SELECT CAST(year(op_ts) * 10000 + month(op_ts) * 100 + day(op_ts) AS INTEGER) AS date_key, b.subscriber_id,
       t.tariff_code, b.amount, b.charge_type, b.description
FROM billing b JOIN subs s ON b.subscriber_id = s.subscriber_id LEFT JOIN tar t ON b.tariff_code = t.tariff_code
