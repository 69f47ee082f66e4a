SELECT f.id, c.city, a.first_day_exposition, a.days_exposition,
  month(a.first_day_exposition) AS month_pub,
  month(a.first_day_exposition + CAST(round_even(a.days_exposition, 0) AS INTEGER)) AS month_rem,
  CASE WHEN f.total_area <> 0 AND a.last_price IS NOT NULL THEN
    CAST((sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((abs(CAST(round(a.last_price * 10000) AS HUGEINT)) // abs(CAST(round(f.total_area * 10000) AS HUGEINT))) + CASE WHEN 2 * (abs(CAST(round(a.last_price * 10000) AS HUGEINT)) - (abs(CAST(round(a.last_price * 10000) AS HUGEINT)) // abs(CAST(round(f.total_area * 10000) AS HUGEINT))) * abs(CAST(round(f.total_area * 10000) AS HUGEINT))) > abs(CAST(round(f.total_area * 10000) AS HUGEINT)) THEN 1 WHEN 2 * (abs(CAST(round(a.last_price * 10000) AS HUGEINT)) - (abs(CAST(round(a.last_price * 10000) AS HUGEINT)) // abs(CAST(round(f.total_area * 10000) AS HUGEINT))) * abs(CAST(round(f.total_area * 10000) AS HUGEINT))) = abs(CAST(round(f.total_area * 10000) AS HUGEINT)) THEN (abs(CAST(round(a.last_price * 10000) AS HUGEINT)) // abs(CAST(round(f.total_area * 10000) AS HUGEINT))) % 2 ELSE 0 END)) AS DOUBLE)
  END AS price_per_sq,
  f.total_area, f.rooms, f.balcony, f.floor
FROM (
WITH b AS (
SELECT quantile_disc(total_area, 0.99) AS total_area_limit,
       quantile_disc(rooms, 0.99) AS rooms_limit,
       quantile_disc(balcony, 0.99) AS balcony_limit
FROM flats
)
SELECT f.* FROM flats f CROSS JOIN b
WHERE f.total_area < b.total_area_limit
  AND (f.rooms < b.rooms_limit OR f.rooms IS NULL)
  AND (f.balcony < b.balcony_limit OR f.balcony IS NULL)
  AND f.city_id <> '6X8I'
) f
LEFT JOIN advertisement a ON a.id = f.id
LEFT JOIN city c ON c.city_id = f.city_id
