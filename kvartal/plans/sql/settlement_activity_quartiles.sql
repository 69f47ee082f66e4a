SELECT city, count_pub, ntile(4) OVER (ORDER BY count_pub DESC, city ASC NULLS LAST)::BIGINT AS activity_quartile
FROM (
WITH e AS (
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
),
g AS (
  SELECT city, count(month_pub)::BIGINT AS count_pub, count(month_rem)::BIGINT AS count_rem,
    CASE WHEN count(month_pub) > 0 THEN
      (2 * 100 * count(month_rem) + count(month_pub)) // (2 * count(month_pub)) / 100.0 END AS share_removal,
    CASE WHEN count(days_exposition) > 0 THEN sign(sum(CAST(round(days_exposition * 10000) AS HUGEINT))) * ((2 * 1 * abs(sum(CAST(round(days_exposition * 10000) AS HUGEINT))) + 10000 * count(days_exposition)) // (2 * 10000 * count(days_exposition))) / 1.0 END AS avg_days_exposition,
    quantile_cont(CAST(round(total_area * 10000) AS HUGEINT), 0.5) AS med_area4,
    CASE WHEN count(price_per_sq) > 0 THEN
      sign(sum(price_per_sq)) * ((2 * 10 * abs(CAST(sum(price_per_sq) AS HUGEINT)) + count(price_per_sq))
        // (2 * count(price_per_sq))) / 10.0 END AS avg_price_m2,
    CASE WHEN count(rooms) > 0 THEN sign(sum(CAST(round(rooms * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(rooms * 10000) AS HUGEINT))) + 10000 * count(rooms)) // (2 * 10000 * count(rooms))) / 10.0 END AS avg_rooms,
    CASE WHEN count(balcony) > 0 THEN sign(sum(CAST(round(balcony * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(balcony * 10000) AS HUGEINT))) + 10000 * count(balcony)) // (2 * 10000 * count(balcony))) / 10.0 END AS avg_balcony,
    CASE WHEN count(floor) > 0 THEN sign(sum(CAST(round(floor * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(floor * 10000) AS HUGEINT))) + 10000 * count(floor)) // (2 * 10000 * count(floor))) / 10.0 END AS avg_floor
  FROM e GROUP BY city HAVING count(month_rem) > 50
)
SELECT city, count_pub, count_rem, share_removal, avg_days_exposition,
  CAST((sign(CAST(round(2 * med_area4) AS HUGEINT)) * sign(20000) * ((abs(CAST(round(2 * med_area4) AS HUGEINT)) // abs(20000)) + CASE WHEN 2 * (abs(CAST(round(2 * med_area4) AS HUGEINT)) - (abs(CAST(round(2 * med_area4) AS HUGEINT)) // abs(20000)) * abs(20000)) > abs(20000) THEN 1 WHEN 2 * (abs(CAST(round(2 * med_area4) AS HUGEINT)) - (abs(CAST(round(2 * med_area4) AS HUGEINT)) // abs(20000)) * abs(20000)) = abs(20000) THEN (abs(CAST(round(2 * med_area4) AS HUGEINT)) // abs(20000)) % 2 ELSE 0 END)) AS DOUBLE) AS median_area,
  avg_price_m2, avg_rooms, avg_balcony, avg_floor
FROM g
) s
