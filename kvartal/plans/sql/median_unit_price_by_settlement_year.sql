WITH p AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         c.city, f.city_id, year(a.first_day_exposition)::INTEGER AS pub_year, a.days_exposition,
         f.parks_around3000,
         CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS up
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
)
SELECT city, pub_year, count(*)::BIGINT AS listings, count(up)::BIGINT AS priced,
  round(quantile_cont(up, 0.5), 2) AS median_price_m2
FROM p GROUP BY city, pub_year
