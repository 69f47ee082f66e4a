WITH b AS (
  SELECT quantile_cont(a.last_price, 0.01) AS min_price, quantile_cont(a.last_price, 0.99) AS max_price,
         quantile_cont(f.total_area, 0.01) AS min_area, quantile_cont(f.total_area, 0.99) AS max_area
  FROM advertisement a JOIN flats f ON f.id = a.id
)
SELECT a.id
FROM advertisement a
JOIN flats f ON f.id = a.id
JOIN city c ON c.city_id = f.city_id
JOIN settlement_type t ON t.type_id = f.type_id
CROSS JOIN b
WHERE t.type = 'город'
  AND year(a.first_day_exposition) BETWEEN 2015 AND 2018
  AND a.last_price BETWEEN b.min_price AND b.max_price
  AND f.total_area BETWEEN b.min_area AND b.max_area
