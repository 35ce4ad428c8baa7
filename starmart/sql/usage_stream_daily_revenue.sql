SELECT CAST(event_ts AS DATE) AS day, service_code, count(*) AS events,
       CAST(COALESCE(sum(revenue_amount), 0) AS DECIMAL(28,4)) AS revenue
FROM usage_events GROUP BY ALL
