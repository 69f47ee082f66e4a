WITH listed AS (
  SELECT a.id, f.city_id, f.rooms, a.days_exposition AS days,
         CAST(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS DATE) AS removed,
         CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS price_m2
  FROM advertisement a JOIN flats f ON f.id = a.id
),
latest AS (SELECT max(first_day_exposition) AS day FROM advertisement),
market AS (
  SELECT city_id, rooms, count(*) AS comparables, quantile_cont(price_m2, 0.5) AS market_price_m2
  FROM listed, latest
  WHERE days IS NOT NULL AND price_m2 IS NOT NULL AND removed <= day AND removed > day - 365
  GROUP BY city_id, rooms
)
SELECT l.id, l.price_m2, coalesce(m.comparables, 0) AS comparables, m.market_price_m2,
  CASE WHEN m.market_price_m2 <> 0 THEN l.price_m2 / m.market_price_m2 END AS price_ratio
FROM listed l LEFT JOIN market m ON m.city_id = l.city_id AND m.rooms = l.rooms
WHERE l.days IS NULL
