WITH dates AS (
  SELECT last_day(CAST(m AS DATE)) AS known_on
  FROM (SELECT unnest(generate_series(date_trunc('month', min(file_date)), date_trunc('month', max(file_date)), INTERVAL 1 MONTH)) AS m FROM usage_arrivals)),
-- The rows known at each report date, replayed one date at a time.
counting AS (
  SELECT known_on, event_id, event_ts, revenue_amount FROM dates JOIN usage_arrivals ON file_date <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, event_id ORDER BY file_date DESC, arrival_id DESC) = 1),
sums AS (SELECT known_on, CAST(date_trunc('month', event_ts) AS DATE) AS month_start, count(*) AS events, coalesce(sum(revenue_amount), 0) AS revenue FROM counting GROUP BY ALL)
SELECT s.known_on, s.month_start, s.events, s.revenue, s.revenue - coalesce(b.revenue, 0) AS change
FROM sums s LEFT JOIN sums b ON b.month_start = s.month_start AND b.known_on = last_day(CAST(date_trunc('month', s.known_on) - INTERVAL 1 DAY AS DATE))
