WITH records AS (
  SELECT subscriber_id, DATE '1900-01-01' AS d, 0 AS batch, NULL::TIMESTAMP AS changed, NULL AS change, msisdn, customer_type, segment, status,
         activation_date, deactivation_date, country, region, city FROM subscribers
  UNION ALL
  SELECT subscriber_id, CAST(changed_at AS DATE), 1, changed_at, change_id, msisdn, customer_type, segment, status,
         activation_date, deactivation_date, country, region, city FROM subscriber_changes
  UNION ALL
  SELECT subscriber_id, DATE '2027-01-01', 2, NULL, NULL, msisdn, customer_type, segment, status,
         activation_date, deactivation_date, country, region, city FROM subscriber_updates),
counting AS (
  SELECT * FROM records WHERE subscriber_id <> ''
  QUALIFY row_number() OVER (PARTITION BY subscriber_id, d ORDER BY batch DESC, changed DESC, change DESC) = 1),
marked AS (
  SELECT *, concat_ws('|', coalesce(msisdn, '~'), coalesce(customer_type, '~'), coalesce(segment, '~'), coalesce(status, '~'),
                      coalesce(CAST(activation_date AS VARCHAR), '~'), coalesce(CAST(deactivation_date AS VARCHAR), '~'),
                      coalesce(country, '~'), coalesce(region, ''), coalesce(city, '')) AS face
  FROM counting),
versions AS (
  SELECT * FROM marked QUALIFY lag(face) OVER (PARTITION BY subscriber_id ORDER BY d) IS DISTINCT FROM face),
history AS (
  SELECT subscriber_id, d, lead(d) OVER w AS until, coalesce(segment, 'UNKNOWN') AS segment
  FROM versions WINDOW w AS (PARTITION BY subscriber_id ORDER BY d)),
use AS (
  SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month_start, u.subscriber_id, coalesce(revenue_amount, 0) AS revenue, t.segment AS seg_then, n.segment AS seg_now
  FROM usage_events u
  JOIN (SELECT subscriber_id FROM subscribers WHERE subscriber_id <> '') s ON s.subscriber_id = u.subscriber_id
  JOIN (SELECT service_code FROM services WHERE service_code <> '') v ON v.service_code = u.service_code
  JOIN history t ON t.subscriber_id = u.subscriber_id AND CAST(event_ts AS DATE) >= t.d AND (t.until IS NULL OR CAST(event_ts AS DATE) < t.until)
  JOIN history n ON n.subscriber_id = u.subscriber_id AND n.until IS NULL),
a AS (SELECT month_start, seg_then AS segment, sum(revenue) AS r, count(DISTINCT subscriber_id) AS n FROM use GROUP BY ALL),
b AS (SELECT month_start, seg_now AS segment, sum(revenue) AS r, count(DISTINCT subscriber_id) AS n FROM use GROUP BY ALL)
SELECT month_start, segment, coalesce(a.r, 0) AS revenue_then, coalesce(b.r, 0) AS revenue_now, coalesce(a.n, 0) AS subscribers_then, coalesce(b.n, 0) AS subscribers_now
FROM a FULL JOIN b USING (month_start, segment)
