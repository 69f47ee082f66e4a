WITH s AS (
  SELECT CAST(round(a.last_price * 10000) AS HUGEINT) AS p, CAST(round(f.total_area * 10000) AS HUGEINT) AS ar
  FROM advertisement a JOIN flats f ON f.id = a.id
  WHERE a.last_price IS NOT NULL AND f.total_area IS NOT NULL AND f.total_area <> 0
), r AS (
  SELECT sign(p) * sign(ar) * ((2 * 100 * abs(p) + abs(ar)) // (2 * abs(ar))) AS pr100 FROM s
)
SELECT min(pr100) / 100.0 AS min_pr, max(pr100) / 100.0 AS max_pr,
       CASE WHEN count(*) > 0 THEN
         sign(sum(pr100)) * ((2 * 100 * abs(sum(pr100)) + 100 * count(*)) // (2 * 100 * count(*))) / 100.0
       END AS avg_pr,
       quantile_disc(pr100, 0.5) / 100.0 AS mediana
FROM r
