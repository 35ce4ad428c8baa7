WITH cel AS (SELECT cell_id, min(technology) AS technology FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '' GROUP BY 1),
per AS (
  SELECT CAST(year(k.kpi_ts) AS INTEGER) AS year, CAST(month(k.kpi_ts) AS INTEGER) AS month, k.cell_id,
         CAST(sum(COALESCE(k.call_attempts, 0)) AS BIGINT) AS attempts, CAST(sum(COALESCE(k.call_drops, 0)) AS BIGINT) AS drops
  FROM network_kpi k JOIN cel c ON k.cell_id = c.cell_id GROUP BY ALL HAVING sum(COALESCE(k.call_attempts, 0)) >= 100),
rated AS (SELECT *, CAST(CAST(sign(100 * drops) * ((2 * abs(100 * drops) * 10000 + (attempts)) // (2 * (attempts))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(9,4)) AS drop_rate_pct FROM per),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY drop_rate_pct DESC, attempts DESC, cell_id) AS INTEGER) AS rank FROM rated)
SELECT r.year, r.month, r.rank, r.cell_id, c.technology, r.attempts, r.drops, r.drop_rate_pct
FROM r JOIN cel c ON r.cell_id = c.cell_id WHERE r.rank <= 10
