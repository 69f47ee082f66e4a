SELECT year(first_day_exposition) AS pub_year, count(*)::BIGINT AS listings,
  (2 * 10000 * count_if(days_exposition <= 30) + count(*)) // (2 * count(*)) / 100.0 AS within_30,
  (2 * 10000 * count_if(days_exposition <= 90) + count(*)) // (2 * count(*)) / 100.0 AS within_90,
  (2 * 10000 * count_if(days_exposition <= 180) + count(*)) // (2 * count(*)) / 100.0 AS within_180,
  (2 * 10000 * count_if(days_exposition <= 365) + count(*)) // (2 * count(*)) / 100.0 AS within_365
FROM advertisement GROUP BY pub_year ORDER BY pub_year
