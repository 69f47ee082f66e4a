SELECT isodow(first_day_exposition)::INTEGER AS weekday, count(*)::BIGINT AS published,
  (2 * 10000 * count(days_exposition) + count(*)) // (2 * count(*)) / 100.0 AS closed_share,
  quantile_cont(days_exposition, 0.5) AS median_days
FROM advertisement GROUP BY weekday ORDER BY weekday
