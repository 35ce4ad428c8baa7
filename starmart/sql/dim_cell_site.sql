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
  FROM places)
SELECT CAST(row_number() OVER (ORDER BY c.cell_id) AS INTEGER) AS cell_key, c.cell_id, c.technology, c.site_name,
       g.country AS geo_country, g.region AS geo_region, g.city AS geo_city
FROM cell_sites c
LEFT JOIN geo g ON c.country = g.country AND COALESCE(c.region, '') = g.r0 AND COALESCE(c.city, '') = g.c0
WHERE c.cell_id IS NOT NULL AND c.cell_id <> ''
