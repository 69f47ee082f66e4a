WITH e AS (
  SELECT year(first_day_exposition) AS year, month(first_day_exposition) AS month, 1 AS pub, 0 AS rem
  FROM advertisement
  UNION ALL
  SELECT year(d) AS year, month(d) AS month, 0 AS pub, 1 AS rem
  FROM (SELECT first_day_exposition + CAST(floor(days_exposition) AS INTEGER) AS d
        FROM advertisement WHERE days_exposition IS NOT NULL) x
)
SELECT year, month, sum(pub)::BIGINT AS published, sum(rem)::BIGINT AS removed
FROM e GROUP BY year, month ORDER BY year, month
