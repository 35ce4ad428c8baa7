WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
ch AS (SELECT * FROM channels WHERE channel_code IS NOT NULL AND channel_code <> '')
SELECT CAST(year(payment_ts) * 10000 + month(payment_ts) * 100 + day(payment_ts) AS INTEGER) AS date_key,
       p.subscriber_id, c.channel_code, p.amount, p.payment_method, p.status
FROM payments p JOIN subs s ON p.subscriber_id = s.subscriber_id LEFT JOIN ch c ON p.channel_code = c.channel_code
