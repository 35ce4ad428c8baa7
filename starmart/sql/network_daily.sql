WITH places AS (
  SELECT country, COALESCE(region, '') AS r0, COALESCE(city, '') AS c0,
         CASE WHEN COALESCE(region, '') = '' AND bool_or(region IS NULL) THEN NULL ELSE COALESCE(region, '') END AS region,
         CASE WHEN COALESCE(city, '') = '' AND bool_or(city IS NULL) THEN NULL ELSE COALESCE(city, '') END AS city
  FROM (SELECT country, region, city FROM subscribers UNION ALL SELECT country, region, city FROM cell_sites) p
  WHERE country IS NOT NULL AND country <> ''
  GROUP BY country, COALESCE(region, ''), COALESCE(city, '')), cel AS (SELECT * FROM cell_sites WHERE cell_id IS NOT NULL AND cell_id <> ''),
fk AS (
  SELECT k.kpi_ts, k.cell_id, COALESCE(k.traffic_mb, 0) AS traffic_mb,
         COALESCE(k.call_attempts, 0) AS call_attempts, COALESCE(k.call_successes, 0) AS call_successes,
         COALESCE(k.call_drops, 0) AS call_drops,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_successes) * ((2 * abs(100 * k.call_successes) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS success_ratio,
         CASE WHEN k.call_attempts > 0 THEN CAST(CAST(sign(100 * k.call_drops) * ((2 * abs(100 * k.call_drops) * 100 + (k.call_attempts)) // (2 * (k.call_attempts))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS drop_ratio
  FROM network_kpi k JOIN cel c ON k.cell_id = c.cell_id),
cellgeo AS (
  SELECT c.cell_id, c.technology, p.region FROM cel c
  LEFT JOIN places p ON c.country = p.country AND COALESCE(c.region, '') = p.r0 AND COALESCE(c.city, '') = p.c0),
g AS (
  SELECT CAST(fk.kpi_ts AS DATE) AS date, cg.technology, cg.region, CAST(sum(fk.traffic_mb) AS DECIMAL(28,4)) AS traffic_mb,
         CAST(sum(success_ratio) * 100 AS HUGEINT) AS s_sum, count(success_ratio) AS s_n,
         CAST(sum(drop_ratio) * 100 AS HUGEINT) AS d_sum, count(drop_ratio) AS d_n
  FROM fk JOIN cellgeo cg ON fk.cell_id = cg.cell_id GROUP BY ALL),
nd AS (
SELECT date, technology, region, traffic_mb,
       CASE WHEN s_n > 0 THEN CAST(CAST(sign(s_sum) * ((2 * abs(s_sum) * 10000 + (100 * s_n)) // (2 * (100 * s_n))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(9,4)) END AS avg_success_ratio,
       CASE WHEN d_n > 0 THEN CAST(CAST(sign(d_sum) * ((2 * abs(d_sum) * 10000 + (100 * d_n)) // (2 * (100 * d_n))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(9,4)) END AS avg_drop_ratio
FROM g)
SELECT * FROM nd
