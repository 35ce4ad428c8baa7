WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
s AS (SELECT CAST(date_trunc('month', activation_date) AS DATE) AS cohort, deactivation_date FROM subs WHERE activation_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM s GROUP BY 1),
grid AS (SELECT z.cohort, CAST(g.m AS DATE) AS m FROM sizes z,
         generate_series(CAST(z.cohort AS TIMESTAMP) + INTERVAL 1 MONTH, TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(m)),
r AS (SELECT g.cohort, g.m, count(*) FILTER (WHERE s.deactivation_date IS NULL OR s.deactivation_date >= g.m) AS retained
      FROM grid g JOIN s ON s.cohort = g.cohort GROUP BY ALL)
SELECT r.cohort, CAST(date_diff('month', r.cohort, r.m) AS INTEGER) AS months_since, z.cohort_size, r.retained,
       CAST(CAST(sign(100 * r.retained) * ((2 * abs(100 * r.retained) * 100 + (z.cohort_size)) // (2 * (z.cohort_size))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) AS retention_pct
FROM r JOIN sizes z ON r.cohort = z.cohort
