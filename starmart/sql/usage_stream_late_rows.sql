WITH files AS (SELECT file_date, max(event_ts) AS latest FROM usage_arrivals GROUP BY file_date),
marks AS (SELECT f.file_date, max(e.latest) AS latest_seen FROM files f JOIN files e ON e.file_date < f.file_date GROUP BY ALL)
SELECT arrival_id, a.file_date, event_id, event_ts, revenue_amount, date_trunc('hour', event_ts) AS hour_start, latest_seen,
       CAST((epoch_us(latest_seen) - epoch_us(event_ts)) // 1000000 AS BIGINT) AS late_seconds
FROM usage_arrivals a JOIN marks USING (file_date)
WHERE date_trunc('hour', event_ts) + INTERVAL 1 HOUR <= latest_seen - INTERVAL 2 DAY
