WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
c AS (SELECT * FROM subs WHERE activation_date <= DATE '2026-10-03' AND (deactivation_date IS NULL OR deactivation_date > DATE '2026-12-31')),
active AS (SELECT DISTINCT subscriber_id FROM usage_events WHERE subscriber_id IS NOT NULL AND CAST(event_ts AS DATE) BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'),
last AS (SELECT subscriber_id, max(event_ts) AS last_event_ts FROM usage_events WHERE CAST(event_ts AS DATE) < DATE '2026-10-03' GROUP BY 1)
SELECT c.subscriber_id, c.segment, c.activation_date, l.last_event_ts
FROM c LEFT JOIN last l ON c.subscriber_id = l.subscriber_id
WHERE c.subscriber_id NOT IN (SELECT subscriber_id FROM active)
