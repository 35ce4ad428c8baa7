WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
u AS (SELECT subscriber_id, count(*) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
             sum(call_duration_sec) FILTER (WHERE service_code = 'VOICE') AS voice_seconds,
             sum(units) FILTER (WHERE service_code = 'SMS') AS sms_units,
             sum(traffic_mb) FILTER (WHERE service_code = 'DATA') AS data_mb, sum(revenue_amount) AS usage_revenue
      FROM usage_events GROUP BY 1),
b AS (SELECT subscriber_id, sum(amount) AS billed FROM billing GROUP BY 1),
p AS (SELECT subscriber_id, sum(amount) FILTER (WHERE status = 'SUCCESS') AS paid FROM payments GROUP BY 1)
SELECT s.subscriber_id, s.segment, s.activation_date, s.deactivation_date, COALESCE(u.events, 0) AS events,
       u.first_event_ts, u.last_event_ts, CAST(COALESCE(u.voice_seconds, 0) AS BIGINT) AS voice_seconds,
       CAST(COALESCE(u.sms_units, 0) AS DECIMAL(28,4)) AS sms_units, CAST(COALESCE(u.data_mb, 0) AS DECIMAL(28,4)) AS data_mb,
       CAST(COALESCE(u.usage_revenue, 0) AS DECIMAL(28,4)) AS usage_revenue,
       CAST(COALESCE(b.billed, 0) AS DECIMAL(28,4)) AS billed, CAST(COALESCE(p.paid, 0) AS DECIMAL(28,4)) AS paid
FROM subs s LEFT JOIN u ON s.subscriber_id = u.subscriber_id LEFT JOIN b ON s.subscriber_id = b.subscriber_id
LEFT JOIN p ON s.subscriber_id = p.subscriber_id
