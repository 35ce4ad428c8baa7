WITH d AS (SELECT subscriber_id, CAST(event_ts AS DATE) AS day, CAST(sum(COALESCE(revenue_amount, 0)) AS DECIMAL(28,4)) AS revenue_day
           FROM usage_events WHERE subscriber_id IS NOT NULL AND subscriber_id <> '' GROUP BY ALL)
SELECT a.subscriber_id, a.day, a.revenue_day, CAST(sum(b.revenue_day) AS DECIMAL(28,4)) AS revenue_30d
FROM d a JOIN d b ON a.subscriber_id = b.subscriber_id AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day
GROUP BY a.subscriber_id, a.day, a.revenue_day
