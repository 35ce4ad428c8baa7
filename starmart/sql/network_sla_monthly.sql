WITH months AS (SELECT CAST(m AS TIMESTAMP) AS m, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS e
                FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)),
parts AS (
  SELECT cell_id, m, greatest(start_ts, m) AS a, least(coalesce(end_ts, TIMESTAMP '2027-01-01'), e) AS b
  FROM outage_windows, months WHERE start_ts < e AND coalesce(end_ts, TIMESTAMP '2027-01-01') > m AND coalesce(end_ts, TIMESTAMP '2027-01-01') > start_ts),
-- Overlapping parts are merged: a new stretch begins where no earlier one reaches.
marked AS (SELECT *, a > max(b) OVER (PARTITION BY cell_id, m ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fresh FROM parts),
stretches AS (SELECT *, sum(CASE WHEN coalesce(fresh, true) THEN 1 ELSE 0 END) OVER (PARTITION BY cell_id, m ORDER BY a, b) AS s FROM marked),
down AS (SELECT cell_id, m, sum(us) // 1000000 AS seconds
         FROM (SELECT cell_id, m, s, epoch_us(max(b)) - epoch_us(min(a)) AS us FROM stretches GROUP BY ALL) GROUP BY ALL),
calls AS (SELECT cell_id, date_trunc('month', kpi_ts) AS m, coalesce(sum(call_attempts), 0) AS n, coalesce(sum(call_successes), 0) AS ok
          FROM network_kpi GROUP BY ALL),
j AS (
  SELECT c.cell_id, m.m, epoch(m.e) - epoch(m.m) AS total, coalesce(d.seconds, 0) AS down, coalesce(n, 0) AS n, coalesce(ok, 0) AS ok
  FROM cell_sites c CROSS JOIN months m LEFT JOIN down d ON d.cell_id = c.cell_id AND d.m = m.m LEFT JOIN calls k ON k.cell_id = c.cell_id AND k.m = m.m
  WHERE c.cell_id <> '')
SELECT cell_id, CAST(m AS DATE) AS month_start, CAST(down AS BIGINT) AS downtime_seconds,
       CAST((2000000 * CAST(total - down AS HUGEINT) + CAST(total AS HUGEINT)) // (2 * CAST(total AS HUGEINT)) AS DECIMAL(28,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS availability_pct,
       CAST(n AS BIGINT) AS call_attempts, CAST(ok AS BIGINT) AS call_successes,
       CASE WHEN n > 0 THEN CAST((2000000 * CAST(ok AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT)) AS DECIMAL(28,0)) * CAST(0.0001 AS DECIMAL(5,4)) END AS success_pct
FROM j
