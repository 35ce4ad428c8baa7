WITH g AS (
  SELECT cell_id, date_trunc('hour', kpi_ts) AS hour_start, CAST(sum(COALESCE(call_attempts, 0)) AS BIGINT) AS attempts,
         CAST(sum(COALESCE(call_drops, 0)) AS BIGINT) AS drops
  FROM network_kpi WHERE cell_id IS NOT NULL GROUP BY ALL)
SELECT cell_id, hour_start, attempts, drops, CAST(CAST(sign(100 * drops) * ((2 * abs(100 * drops) * 100 + (attempts)) // (2 * (attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(7,2)) AS drop_rate_pct
FROM g WHERE attempts >= 20 AND drops * 10 > attempts
