SELECT f.rooms, count(*)::BIGINT AS closed,
  CASE WHEN count(a.days_exposition) > 0 THEN sign(sum(CAST(round(a.days_exposition * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(a.days_exposition * 10000) AS HUGEINT))) + 10000 * count(a.days_exposition)) // (2 * 10000 * count(a.days_exposition))) / 10.0 END AS avg_days,
  quantile_cont(a.days_exposition, 0.25) AS p25_days, quantile_cont(a.days_exposition, 0.5) AS p50_days,
  quantile_cont(a.days_exposition, 0.75) AS p75_days
FROM advertisement a JOIN flats f ON f.id = a.id
WHERE a.days_exposition IS NOT NULL
GROUP BY f.rooms
