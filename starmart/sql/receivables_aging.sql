WITH moves AS (
  SELECT subscriber_id, CAST(op_ts AS DATE) AS d, amount FROM billing
  UNION ALL
  SELECT subscriber_id, CAST(payment_ts AS DATE), -amount FROM payments WHERE status = 'SUCCESS'),
known AS (
  SELECT * FROM moves WHERE d <= DATE '2026-12-31' AND amount IS NOT NULL
    AND subscriber_id IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id <> '')),
credits AS (SELECT subscriber_id, -sum(amount) AS credit FROM known WHERE amount < 0 GROUP BY ALL),
-- Charges one by one: what earlier ones leave of the credits settles each.
charges AS (
  SELECT subscriber_id, d, amount, sum(amount) OVER (PARTITION BY subscriber_id ORDER BY d, amount, n) AS so_far
  FROM (SELECT *, row_number() OVER () AS n FROM known WHERE amount > 0)),
open AS (
  SELECT c.subscriber_id, d, least(amount, so_far - coalesce(credit, 0)) AS unpaid, DATE '2026-12-31' - d AS age
  FROM charges c LEFT JOIN credits USING (subscriber_id) WHERE so_far > coalesce(credit, 0))
SELECT subscriber_id, CAST(sum(unpaid) AS DECIMAL(28,4)) AS balance,
       CAST(coalesce(sum(unpaid) FILTER (age <= 30), 0) AS DECIMAL(28,4)) AS due_0_30,
       CAST(coalesce(sum(unpaid) FILTER (age > 30 AND age <= 60), 0) AS DECIMAL(28,4)) AS due_31_60,
       CAST(coalesce(sum(unpaid) FILTER (age > 60 AND age <= 90), 0) AS DECIMAL(28,4)) AS due_61_90,
       CAST(coalesce(sum(unpaid) FILTER (age > 90), 0) AS DECIMAL(28,4)) AS due_over_90, min(d) AS oldest_due_date
FROM open GROUP BY subscriber_id
