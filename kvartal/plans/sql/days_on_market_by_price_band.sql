WITH p AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
         a.days_exposition AS days,
         (sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((2 * 100 * abs(CAST(round(a.last_price * 10000) AS HUGEINT)) + abs(CAST(round(f.total_area * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f.total_area * 10000) AS HUGEINT))))) AS pr100
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
  WHERE a.days_exposition IS NOT NULL AND f.total_area <> 0 AND a.last_price IS NOT NULL
),
r AS (
  SELECT region, pr100, row_number() OVER (PARTITION BY region ORDER BY pr100) AS rn,
         count(*) OVER (PARTITION BY region) AS n
  FROM p
),
cuts AS (
  SELECT r.region, r.pr100 AS cut
  FROM r JOIN range(1, 5) d(b) ON r.rn = (d.b * r.n + 4) // 5
),
banded AS (
  SELECT p.region, p.days, p.pr100,
         1 + (SELECT count(*) FROM cuts WHERE cuts.region = p.region AND p.pr100 > cuts.cut) AS band
  FROM p
)
SELECT region, band::INTEGER AS price_band, count(*)::BIGINT AS listings,
  min(pr100) / 100.0 AS min_price_m2, max(pr100) / 100.0 AS max_price_m2,
  sign(sum(CAST(round(days * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(days * 10000) AS HUGEINT))) + 10000 * count(days)) // (2 * 10000 * count(days))) / 10.0 AS avg_days,
  quantile_cont(days, 0.5) AS median_days
FROM banded
GROUP BY region, band
ORDER BY region, price_band
