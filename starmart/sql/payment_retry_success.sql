WITH f AS (SELECT *, row_number() OVER () AS _rid FROM payments WHERE status = 'FAILED' AND subscriber_id IS NOT NULL),
r AS (SELECT f._rid, min(s.payment_ts) AS nxt FROM f JOIN payments s ON s.subscriber_id = f.subscriber_id AND s.status = 'SUCCESS'
      AND s.payment_ts > f.payment_ts AND s.payment_ts <= f.payment_ts + INTERVAL 24 HOUR GROUP BY 1)
SELECT f.payment_id, f.subscriber_id, f.payment_ts, r.nxt IS NOT NULL AS recovered,
       CAST(floor(epoch(r.nxt - f.payment_ts) / 60) AS BIGINT) AS minutes_to_recover
FROM f LEFT JOIN r ON f._rid = r._rid
