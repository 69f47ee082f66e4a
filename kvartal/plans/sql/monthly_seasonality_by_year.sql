WITH c AS (
  SELECT year(first_day_exposition) AS year, month(first_day_exposition) AS month, count(*) AS published
  FROM advertisement GROUP BY 1, 2
)
SELECT year, month, published::BIGINT AS published,
  (2 * 10 * 100 * published + sum(published) OVER (PARTITION BY year)) // (2 * sum(published) OVER (PARTITION BY year)) / 10.0 AS year_share,
  rank() OVER (PARTITION BY year ORDER BY published DESC)::BIGINT AS month_rank
FROM c ORDER BY year, month
