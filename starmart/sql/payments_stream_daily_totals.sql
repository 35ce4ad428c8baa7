SELECT CAST(payment_ts AS DATE) AS day, status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,4)) AS amount
FROM payments GROUP BY ALL
