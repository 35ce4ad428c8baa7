WITH e AS (SELECT subscriber_id, event_ts, traffic_mb FROM usage_events
           WHERE service_code = 'DATA' AND subscriber_id IS NOT NULL AND subscriber_id <> ''),
x AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY subscriber_id ORDER BY event_ts)),
y AS (SELECT *, sum(st) OVER (PARTITION BY subscriber_id ORDER BY event_ts, st DESC ROWS UNBOUNDED PRECEDING) AS sess FROM x)
SELECT subscriber_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(COALESCE(sum(traffic_mb), 0) AS DECIMAL(28,4)) AS traffic_mb
FROM y GROUP BY subscriber_id, sess
