SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN 'Санкт-Петербург' ELSE 'Ленинградская область' END AS region,
  count(*)::BIGINT AS closed,
  quantile_cont(a.days_exposition, 0.25) AS p25, quantile_cont(a.days_exposition, 0.5) AS p50,
  quantile_cont(a.days_exposition, 0.75) AS p75, quantile_cont(a.days_exposition, 0.9) AS p90
FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
WHERE a.days_exposition IS NOT NULL
GROUP BY region
