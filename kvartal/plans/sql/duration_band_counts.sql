WITH b AS (
  SELECT CASE WHEN days_exposition IS NULL THEN NULL
              WHEN days_exposition BETWEEN 1 AND 30 THEN 'Месяц'
              WHEN days_exposition BETWEEN 31 AND 90 THEN 'Квартал'
              WHEN days_exposition BETWEEN 91 AND 180 THEN 'Полгода'
              ELSE 'Более полугода' END AS duration_category
  FROM advertisement
)
SELECT duration_category, count(*)::BIGINT AS listings,
       (2 * 100 * 100 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 100.0 AS share
FROM b GROUP BY duration_category
