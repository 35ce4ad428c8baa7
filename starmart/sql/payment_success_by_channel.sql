WITH g AS (
  SELECT CAST(year(payment_ts) AS INTEGER) AS year, CAST(month(payment_ts) AS INTEGER) AS month, channel_code,
         count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
         CAST(COALESCE(sum(amount) FILTER (WHERE status = 'SUCCESS'), 0) AS DECIMAL(28,4)) AS collected
  FROM payments GROUP BY ALL)
SELECT year, month, channel_code, attempts, successes,
       CAST(CAST(sign(100 * successes) * ((2 * abs(100 * successes) * 100 + (attempts)) // (2 * (attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) AS success_pct, collected
FROM g
