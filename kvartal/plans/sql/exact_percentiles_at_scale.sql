WITH p AS (
  SELECT f.city_id, a.last_price / f.total_area AS up
  FROM advertisement a JOIN flats f ON f.id = a.id
  WHERE f.total_area <> 0 AND a.last_price IS NOT NULL
),
g AS (
  SELECT city_id, count(*)::BIGINT AS priced, quantile_disc(up, 0.01) AS q01,
         quantile_disc(up, 0.5) AS q50, quantile_disc(up, 0.99) AS q99
  FROM p GROUP BY city_id
)
SELECT city_id, 0.01 AS p, priced, q01 AS value FROM g UNION ALL
SELECT city_id, 0.5, priced, q50 FROM g UNION ALL
SELECT city_id, 0.99, priced, q99 FROM g
