WITH places AS (
  -- Conformed places: country exact, region and city with NULL equal to ''; a field seen as
  -- both NULL and '' is stored as NULL. Keys follow (country, region, city) order with NULL as ''.
  SELECT country, COALESCE(region, '') AS r0, COALESCE(city, '') AS c0,
         CASE WHEN COALESCE(region, '') = '' AND bool_or(region IS NULL) THEN NULL ELSE COALESCE(region, '') END AS region,
         CASE WHEN COALESCE(city, '') = '' AND bool_or(city IS NULL) THEN NULL ELSE COALESCE(city, '') END AS city
  FROM (SELECT country, region, city FROM subscribers UNION ALL SELECT country, region, city FROM cell_sites) p
  WHERE country IS NOT NULL AND country <> ''
  GROUP BY country, COALESCE(region, ''), COALESCE(city, '')),
geo AS (
  SELECT CAST(row_number() OVER (ORDER BY country, r0, c0) AS INTEGER) AS geo_key, country, region, city, r0, c0
  FROM places),
upd AS (SELECT * FROM subscriber_updates WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
fresh AS (
  -- Places of the batch that no stored place matches, numbered after the largest stored key.
  SELECT u.country, COALESCE(u.region, '') AS r0, COALESCE(u.city, '') AS c0,
         CASE WHEN COALESCE(u.region, '') = '' AND bool_or(u.region IS NULL) THEN NULL ELSE COALESCE(u.region, '') END AS region,
         CASE WHEN COALESCE(u.city, '') = '' AND bool_or(u.city IS NULL) THEN NULL ELSE COALESCE(u.city, '') END AS city
  FROM upd u
  WHERE u.country IS NOT NULL AND u.country <> ''
    AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.country = u.country AND g.r0 = COALESCE(u.region, '')
                                          AND g.c0 = COALESCE(u.city, ''))
  GROUP BY u.country, COALESCE(u.region, ''), COALESCE(u.city, '')),
geo2 AS (
  SELECT country, region, city, r0, c0 FROM geo
  UNION ALL SELECT country, region, city, r0, c0 FROM fresh),
cur AS (
  SELECT CAST(row_number() OVER (ORDER BY subscriber_id) AS INTEGER) AS subscriber_key, *
  FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
merged AS (
  -- Every batch row overwrites its subscriber, NULLs included; other subscribers stay as they are.
  SELECT c.subscriber_key, c.subscriber_id, c.msisdn, c.customer_type, c.segment, c.status,
         c.activation_date, c.deactivation_date, c.country, c.region, c.city
  FROM cur c WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.subscriber_id = c.subscriber_id)
  UNION ALL
  SELECT c.subscriber_key, u.subscriber_id, u.msisdn, u.customer_type, u.segment, u.status,
         u.activation_date, u.deactivation_date, u.country, u.region, u.city
  FROM upd u LEFT JOIN cur c ON c.subscriber_id = u.subscriber_id),
keyed AS (
  SELECT subscriber_key, subscriber_id, msisdn, customer_type, segment, status, activation_date,
         deactivation_date, country, region, city FROM merged WHERE subscriber_key IS NOT NULL
  UNION ALL
  SELECT CAST((SELECT COALESCE(max(subscriber_key), 0) FROM cur) + row_number() OVER (ORDER BY subscriber_id) AS INTEGER),
         subscriber_id, msisdn, customer_type, segment, status, activation_date, deactivation_date, country, region, city
  FROM merged WHERE subscriber_key IS NULL)
SELECT k.subscriber_key, k.subscriber_id, k.msisdn, k.customer_type, k.segment, k.status, k.activation_date,
       k.deactivation_date, g.country AS geo_country, g.region AS geo_region, g.city AS geo_city
FROM keyed k
LEFT JOIN geo2 g ON k.country = g.country AND COALESCE(k.region, '') = g.r0 AND COALESCE(k.city, '') = g.c0
