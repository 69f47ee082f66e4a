SELECT id, city, total_area, rooms, balcony, floor, price_per_sq, region, duration_category,
       is_studio_apart, is_with_parks
FROM (
WITH tr AS (
WITH b AS (
SELECT quantile_disc(total_area, 0.99) AS total_area_limit,
       quantile_disc(rooms, 0.99) AS rooms_limit,
       quantile_disc(balcony, 0.99) AS balcony_limit,
       quantile_disc(ceiling_height, 0.99) AS ceiling_height_limit_h,
       quantile_disc(ceiling_height, 0.01) AS ceiling_height_limit_l,
       quantile_disc(floor, 0.99) AS floor_limit
FROM flats
)
SELECT f.* FROM flats f CROSS JOIN b
WHERE f.total_area < b.total_area_limit
  AND (f.rooms < b.rooms_limit OR f.rooms IS NULL)
  AND (f.balcony < b.balcony_limit OR f.balcony IS NULL)
  AND ((f.ceiling_height < b.ceiling_height_limit_h AND f.ceiling_height > b.ceiling_height_limit_l)
       OR f.ceiling_height IS NULL)
),
j AS (
  SELECT a.id, c.city, t.type, f.total_area, f.rooms, f.balcony, f.floor, f.parks_around3000,
         a.days_exposition, 
  CAST(round(a.last_price * 10000) AS HUGEINT) AS p4,
  CAST(round(f.total_area * 10000) AS HUGEINT) AS a4
  FROM advertisement a
  JOIN tr f ON f.id = a.id
  JOIN city c ON c.city_id = f.city_id
  JOIN settlement_type t ON t.type_id = f.type_id
  WHERE a.days_exposition IS NOT NULL AND f.total_area IS NOT NULL AND a.last_price IS NOT NULL
    AND f.rooms IS NOT NULL AND f.balcony IS NOT NULL AND t.type = 'город'
)
SELECT id, city, type, total_area, rooms, balcony, floor,
  CASE WHEN a4 <> 0 THEN CAST((sign(p4) * sign(a4) * ((abs(p4) // abs(a4)) + CASE WHEN 2 * (abs(p4) - (abs(p4) // abs(a4)) * abs(a4)) > abs(a4) THEN 1 WHEN 2 * (abs(p4) - (abs(p4) // abs(a4)) * abs(a4)) = abs(a4) THEN (abs(p4) // abs(a4)) % 2 ELSE 0 END)) AS DOUBLE) END AS price_per_sq,
  CASE WHEN city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
  CASE WHEN days_exposition BETWEEN 1 AND 30 THEN 'Месяц'
       WHEN days_exposition BETWEEN 31 AND 90 THEN 'Квартал'
       WHEN days_exposition BETWEEN 91 AND 180 THEN 'Полгода'
       ELSE 'Более полугода' END AS duration_category,
  CASE WHEN rooms = 1 THEN 1 ELSE 0 END AS is_studio_apart,
  CASE WHEN parks_around3000 IS NOT NULL THEN 1 ELSE 0 END AS is_with_parks
FROM j
) x
