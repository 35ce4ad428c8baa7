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
  SELECT * FROM marked QUALIFY lag(face) OVER (PARTITION BY subscriber_id ORDER BY d) IS DISTINCT FROM face)
SELECT subscriber_id, d AS valid_from, lead(d) OVER w - 1 AS valid_to, lead(d) OVER w IS NULL AS is_current,
       msisdn, customer_type, segment, status, activation_date, deactivation_date, country, region, city
FROM versions WINDOW w AS (PARTITION BY subscriber_id ORDER BY d)
