WITH daily AS (
  SELECT k.cell_id, CAST(k.kpi_ts AS DATE) AS day, CAST(COALESCE(sum(k.traffic_mb), 0) AS DECIMAL(28,4)) AS traffic_mb
  FROM network_kpi k
  WHERE k.cell_id IN (SELECT cell_id FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '')
  GROUP BY 1, 2),
b AS (
  SELECT cell_id, day, traffic_mb,
         CAST(count(*) OVER w AS INTEGER) AS baseline_days,
         avg(CAST(traffic_mb AS DOUBLE)) OVER w AS baseline_mean,
         stddev_pop(CAST(traffic_mb AS DOUBLE)) OVER w AS baseline_std
  FROM daily
  WINDOW w AS (PARTITION BY cell_id ORDER BY day
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT cell_id, day, traffic_mb, baseline_days, baseline_mean, baseline_std,
       (CAST(traffic_mb AS DOUBLE) - baseline_mean) / baseline_std AS z_score
FROM b
WHERE baseline_days >= 7 AND baseline_std > 0
  AND abs((CAST(traffic_mb AS DOUBLE) - baseline_mean) / baseline_std) > 3
