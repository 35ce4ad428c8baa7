WITH v AS (SELECT event_id, event_ts, count(*) AS n FROM usage_events GROUP BY ALL),
d AS (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM usage_events) z GROUP BY 1),
c AS (SELECT event_id, count(*) AS copies, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM usage_events GROUP BY 1 HAVING count(*) > 1)
SELECT c.event_id, c.copies, d.versions, c.first_ts, c.last_ts FROM c JOIN d ON c.event_id = d.event_id
