WITH entries AS (
  SELECT subscriber_id, date_trunc('month', op_ts) AS m, CAST(op_ts AS DATE) AS d, amount, true AS billed FROM billing WHERE amount IS NOT NULL
  UNION ALL
  SELECT subscriber_id, date_trunc('month', payment_ts), CAST(payment_ts AS DATE), amount, false FROM payments WHERE status = 'SUCCESS'),
known AS (SELECT * FROM entries WHERE d <= DATE '2026-12-31' AND subscriber_id IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id <> '')),
months AS (SELECT subscriber_id, unnest(generate_series(min(m), TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS m FROM known GROUP BY subscriber_id),
sums AS (
  SELECT s.subscriber_id, s.m, coalesce(sum(amount) FILTER (billed AND amount > 0), 0) AS charges, coalesce(-sum(amount) FILTER (billed AND amount < 0), 0) AS credits,
         coalesce(sum(amount) FILTER (NOT billed AND amount > 0), 0) AS payments, coalesce(-sum(amount) FILTER (NOT billed AND amount < 0), 0) AS refunds
  FROM months s LEFT JOIN known k ON k.subscriber_id = s.subscriber_id AND k.m = s.m GROUP BY ALL),
running AS (SELECT *, sum(charges - credits - payments + refunds) OVER (PARTITION BY subscriber_id ORDER BY m) AS closing FROM sums)
SELECT subscriber_id, CAST(m AS DATE) AS month_start, coalesce(lag(closing) OVER (PARTITION BY subscriber_id ORDER BY m), 0) AS opening_balance,
       charges, credits, payments, refunds, closing AS closing_balance
FROM running
