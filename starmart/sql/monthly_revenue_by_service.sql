SELECT CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month, service_code,
       count(*) AS events, count(DISTINCT subscriber_id) AS subscribers,
       CAST(COALESCE(sum(call_duration_sec), 0) AS BIGINT) AS voice_seconds,
       CAST(COALESCE(sum(units), 0) AS DECIMAL(28,4)) AS units, CAST(COALESCE(sum(traffic_mb), 0) AS DECIMAL(28,4)) AS traffic_mb,
       CAST(COALESCE(sum(revenue_amount), 0) AS DECIMAL(28,4)) AS revenue
FROM usage_events GROUP BY ALL
