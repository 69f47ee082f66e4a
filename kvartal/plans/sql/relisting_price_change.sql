WITH groups AS (
  SELECT city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000,
         min(id) AS first_id
  FROM flats WHERE total_area IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2
),
members AS (
  SELECT g.first_id, f.id
  FROM flats f JOIN groups g
    ON f.city_id IS NOT DISTINCT FROM g.city_id AND f.type_id IS NOT DISTINCT FROM g.type_id
   AND f.total_area IS NOT DISTINCT FROM g.total_area AND f.rooms IS NOT DISTINCT FROM g.rooms
   AND f.balcony IS NOT DISTINCT FROM g.balcony AND f.ceiling_height IS NOT DISTINCT FROM g.ceiling_height
   AND f.floor IS NOT DISTINCT FROM g.floor AND f.parks_around3000 IS NOT DISTINCT FROM g.parks_around3000
),
listed AS (
  SELECT m.first_id, m.id, a.first_day_exposition AS day, a.last_price AS price
  FROM members m JOIN advertisement a ON a.id = m.id
),
firsts AS (
  SELECT first_id, id AS first_listing_id, day AS first_day, price AS first_price
  FROM (SELECT *, row_number() OVER (PARTITION BY first_id ORDER BY day, id) AS rk FROM listed)
  WHERE rk = 1
)
SELECT l.first_id, l.id, f.first_listing_id,
  CAST(l.day - f.first_day AS INTEGER) AS days_since_first,
  l.price - f.first_price AS price_change,
  CASE WHEN f.first_price <> 0 AND l.price IS NOT NULL THEN
    sign(l.price - f.first_price) * sign(f.first_price)
      * ((2 * 100 * abs(CAST(round((l.price - f.first_price) * 100 * 10000) AS HUGEINT))
          + abs(CAST(round(f.first_price * 10000) AS HUGEINT)))
         // (2 * abs(CAST(round(f.first_price * 10000) AS HUGEINT)))) / 100.0
  END AS price_change_pct
FROM listed l JOIN firsts f ON f.first_id = l.first_id
WHERE l.id <> f.first_listing_id
ORDER BY l.first_id, l.id
