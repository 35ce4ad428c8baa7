SELECT CAST(event_ts AS DATE) AS day,
       count(DISTINCT CASE WHEN subscriber_id <> '' THEN subscriber_id END) AS active_subscribers, count(*) AS events
FROM usage_events GROUP BY 1
