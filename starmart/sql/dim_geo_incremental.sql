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
fresh AS (
  -- Places of the update batch that no stored place matches, conformed the same way and
  -- numbered after the largest stored key in (country, region, city) order.
  SELECT u.country, COALESCE(u.region, '') AS r0, COALESCE(u.city, '') AS c0,
         CASE WHEN COALESCE(u.region, '') = '' AND bool_or(u.region IS NULL) THEN NULL ELSE COALESCE(u.region, '') END AS region,
         CASE WHEN COALESCE(u.city, '') = '' AND bool_or(u.city IS NULL) THEN NULL ELSE COALESCE(u.city, '') END AS city
  FROM subscriber_updates u
  WHERE u.country IS NOT NULL AND u.country <> ''
    AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.country = u.country AND g.r0 = COALESCE(u.region, '')
                                          AND g.c0 = COALESCE(u.city, ''))
  GROUP BY u.country, COALESCE(u.region, ''), COALESCE(u.city, ''))
SELECT geo_key, country, region, city, false AS is_new FROM geo
UNION ALL
SELECT CAST((SELECT COALESCE(max(geo_key), 0) FROM geo) + row_number() OVER (ORDER BY country, r0, c0) AS INTEGER) AS geo_key,
       country, region, city, true AS is_new
FROM fresh
