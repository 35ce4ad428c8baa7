WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> '')
SELECT u.event_id, u.event_ts, u.subscriber_id,
       CASE WHEN s.subscriber_id IS NULL OR s.activation_date IS NULL THEN NULL
            ELSE s.activation_date <= CAST(u.event_ts AS DATE)
                 AND (s.deactivation_date IS NULL OR CAST(u.event_ts AS DATE) <= s.deactivation_date) END AS in_lifetime
FROM usage_events u LEFT JOIN (SELECT subscriber_id, min(activation_date) AS activation_date,
  min(deactivation_date) AS deactivation_date FROM subs GROUP BY 1) s ON u.subscriber_id = s.subscriber_id
