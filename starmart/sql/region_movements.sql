WITH steps AS (
  SELECT u.subscriber_id, event_ts, c.country, c.region, lag(c.country) OVER w AS from_country, lag(c.region) OVER w AS from_region
  FROM usage_events u JOIN cell_sites c ON c.cell_id = u.cell_id
  WHERE u.subscriber_id <> '' AND c.country <> '' AND c.region <> ''
  WINDOW w AS (PARTITION BY u.subscriber_id ORDER BY event_ts, event_id, u.cell_id))
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, from_country, from_region, country AS to_country, region AS to_region,
       count(*) AS movements, count(DISTINCT subscriber_id) AS subscribers
FROM steps WHERE from_country <> country OR from_region <> region GROUP BY ALL
