WITH listed AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region, t.type, c.city, a.days_exposition AS days,
         CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS price_m2
  FROM advertisement a JOIN flats f ON f.id = a.id
  JOIN city c ON c.city_id = f.city_id JOIN settlement_type t ON t.type_id = f.type_id
)
SELECT 3 - bit_count(grouping(region, type, city)) AS level, region, type, city, count(*) AS listings,
  count(*) - count(days) AS open_listings, quantile_cont(price_m2, 0.5) AS median_price_m2, quantile_cont(days, 0.5) AS median_days
FROM listed GROUP BY GROUPING SETS ((), (region), (region, type), (region, type, city))
