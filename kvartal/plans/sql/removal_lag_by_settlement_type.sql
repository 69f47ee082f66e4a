SELECT t.type, year(a.first_day_exposition)::INTEGER AS pub_year, count(*)::BIGINT AS closed,
  quantile_cont(a.days_exposition, 0.25) AS p25_days, quantile_cont(a.days_exposition, 0.5) AS p50_days,
  quantile_cont(a.days_exposition, 0.75) AS p75_days
FROM advertisement a JOIN flats f ON f.id = a.id JOIN settlement_type t ON t.type_id = f.type_id
WHERE a.days_exposition IS NOT NULL
GROUP BY t.type, year(a.first_day_exposition)
ORDER BY t.type NULLS LAST, pub_year
