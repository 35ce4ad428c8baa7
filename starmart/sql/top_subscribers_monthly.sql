WITH per AS (
  SELECT CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month, subscriber_id,
         CAST(COALESCE(sum(revenue_amount), 0) AS DECIMAL(28,4)) AS revenue
  FROM usage_events WHERE subscriber_id IS NOT NULL AND subscriber_id <> '' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, subscriber_id) AS INTEGER) AS rank FROM per)
SELECT year, month, rank, subscriber_id, revenue FROM r WHERE rank <= 10
