WITH x AS (
  SELECT *, lag(tariff_code) OVER w AS prev, row_number() OVER w AS rn FROM subscriptions
  WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from, subscription_id))
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month_start, prev AS from_tariff, tariff_code AS to_tariff, count(*) AS migrations
FROM x WHERE rn > 1 AND prev IS DISTINCT FROM tariff_code GROUP BY ALL
