WITH listed AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region, year(a.first_day_exposition) AS pub_year, a.last_price AS price,
    lag(a.last_price) OVER (
      PARTITION BY f.city_id, f.type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000
      ORDER BY a.first_day_exposition, a.id) AS before
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
  WHERE f.total_area IS NOT NULL
)
SELECT region, pub_year, count(*) AS relistings, 100 * count(*) FILTER (price < before) / count(*) AS cheaper_share,
  quantile_cont(100 * (price - before) / before, 0.5) AS median_change
FROM listed WHERE before > 0 AND price IS NOT NULL GROUP BY region, pub_year
