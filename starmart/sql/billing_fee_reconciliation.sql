WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
ms AS (SELECT CAST(g.m AS DATE) AS month_start FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(m)),
sm AS (SELECT DISTINCT s.subscriber_id, ms.month_start FROM subs s JOIN ms
       ON s.activation_date <= ms.month_start AND (s.deactivation_date IS NULL OR ms.month_start <= s.deactivation_date)),
fees(tariff_code, fee) AS (VALUES ('T01', 425), ('T02', 500), ('T03', 650), ('T04', 700), ('T05', 1300), ('T06', 1900), ('T07', 385), ('T08', 310)),
mult(segment, m) AS (VALUES ('Mass', 1.0), ('Youth', 0.9), ('Premium', 1.4), ('Business', 1.7)),
us AS (SELECT subscriber_id, min(segment) AS segment FROM subs GROUP BY 1),
run AS (
  SELECT x.subscription_id, x.subscriber_id, x.tariff_code, ms.month_start,
         CAST(round(CAST(f.fee AS DECIMAL(10,4)) * CAST(COALESCE(mu.m, 1.0) AS DECIMAL(3,1))
              * CASE year(ms.month_start) WHEN 2024 THEN CAST(0.85 AS DECIMAL(4,2)) WHEN 2025 THEN CAST(1.00 AS DECIMAL(4,2))
                WHEN 2026 THEN CAST(1.20 AS DECIMAL(4,2)) ELSE CAST(1 AS DECIMAL(4,2)) END, 4) AS DECIMAL(18,4)) AS amount,
         'monthly_fee' AS charge_type
  FROM subscriptions x JOIN fees f ON x.tariff_code = f.tariff_code
  JOIN ms ON x.valid_from <= ms.month_start AND (x.valid_to IS NULL OR ms.month_start <= x.valid_to)
  JOIN sm ON sm.subscriber_id = x.subscriber_id AND sm.month_start = ms.month_start
  LEFT JOIN us ON us.subscriber_id = x.subscriber_id LEFT JOIN mult mu ON us.segment = mu.segment),
b AS (SELECT subscriber_id, CAST(date_trunc('month', op_ts) AS DATE) AS month_start, CAST(sum(amount) AS DECIMAL(28,4)) AS billed_amount
      FROM billing WHERE charge_type = 'monthly_fee' AND subscriber_id IS NOT NULL GROUP BY ALL),
e AS (SELECT subscriber_id, month_start, CAST(sum(amount) AS DECIMAL(28,4)) AS expected_amount FROM run GROUP BY ALL)
SELECT COALESCE(b.subscriber_id, e.subscriber_id) AS subscriber_id, COALESCE(b.month_start, e.month_start) AS month_start,
       b.billed_amount, e.expected_amount,
       CAST(COALESCE(b.billed_amount, 0) - COALESCE(e.expected_amount, 0) AS DECIMAL(29,4)) AS difference
FROM b FULL OUTER JOIN e ON b.subscriber_id = e.subscriber_id AND b.month_start = e.month_start
