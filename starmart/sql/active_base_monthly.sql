WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''), b0 AS (SELECT min(d) AS lo, max(d) AS hi FROM (
  SELECT CAST(event_ts AS DATE) AS d FROM usage_events UNION ALL SELECT CAST(op_ts AS DATE) FROM billing
  UNION ALL SELECT CAST(payment_ts AS DATE) FROM payments UNION ALL SELECT CAST(kpi_ts AS DATE) FROM network_kpi
  UNION ALL SELECT activation_date FROM subscribers UNION ALL SELECT deactivation_date FROM subscribers) x),
bounds AS (SELECT COALESCE(lo, DATE '2024-01-01') AS min_date, COALESCE(hi, DATE '2026-12-31') AS max_date FROM b0),
days AS (SELECT CAST(g.d AS DATE) AS d FROM bounds, generate_series(CAST(min_date AS TIMESTAMP), CAST(max_date AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)),
months AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS ms FROM days)
SELECT m.ms AS month_start, count(*) AS active_subscribers FROM months m
JOIN subs s ON s.activation_date <= m.ms AND (s.deactivation_date IS NULL OR s.deactivation_date >= m.ms)
GROUP BY m.ms
