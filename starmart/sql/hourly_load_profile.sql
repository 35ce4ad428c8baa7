WITH cel AS (SELECT cell_id, min(technology) AS technology FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> '' GROUP BY 1),
g AS (SELECT c.technology, CAST(hour(k.kpi_ts) AS INTEGER) AS hour, count(*) AS readings,
             CAST(sum(COALESCE(k.call_attempts, 0)) AS BIGINT) AS attempts
      FROM network_kpi k JOIN cel c ON k.cell_id = c.cell_id GROUP BY ALL)
SELECT technology, hour, readings, attempts, CAST(CAST(sign(attempts) * ((2 * abs(attempts) * 10000 + (readings)) // (2 * (readings))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) AS avg_attempts FROM g
