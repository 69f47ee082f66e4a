WITH p AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         a.last_price / f.total_area AS up
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
  WHERE f.total_area <> 0 AND a.last_price IS NOT NULL
)
SELECT region, floor(up / 10000) * 10000.0 AS bucket_start, count(*)::BIGINT AS listings
FROM p GROUP BY region, bucket_start ORDER BY region, bucket_start
