WITH p AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         (sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((2 * 100 * abs(CAST(round(a.last_price * 10000) AS HUGEINT)) + abs(CAST(round(f.total_area * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f.total_area * 10000) AS HUGEINT))))) AS pr100
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
  WHERE f.total_area <> 0 AND a.last_price IS NOT NULL
),
r AS (
  SELECT region, pr100, row_number() OVER (PARTITION BY region ORDER BY pr100) AS rn,
         count(*) OVER (PARTITION BY region) AS n
  FROM p
)
SELECT r.region, d.decile::INTEGER AS decile, r.pr100 / 100.0 AS price_m2
FROM r JOIN range(1, 10) d(decile) ON r.rn = (d.decile * r.n + 9) // 10
ORDER BY region, decile
