WITH p AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         c.city, f.city_id, year(a.first_day_exposition)::INTEGER AS pub_year, a.days_exposition,
         f.parks_around3000,
         CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS up
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
)
SELECT region, CASE WHEN parks_around3000 IS NOT NULL THEN 1 ELSE 0 END AS with_parks,
  count(*)::BIGINT AS listings, round(avg(up), 1) AS avg_price_m2, round(quantile_cont(up, 0.5), 1) AS median_price_m2
FROM p WHERE up IS NOT NULL GROUP BY region, with_parks ORDER BY region, with_parks
