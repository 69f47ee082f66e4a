SELECT id, reason IS NULL AS clean, reason FROM (
SELECT a.id,
  CASE WHEN c.city_id IS NULL THEN 'unknown_city'
       WHEN t.type_id IS NULL THEN 'unknown_type'
       WHEN f.total_area IS NULL OR NOT (f.total_area > 0) THEN 'bad_area'
       WHEN a.last_price IS NULL OR NOT (a.last_price > 0) THEN 'bad_price'
       WHEN a.days_exposition IS NOT NULL AND a.days_exposition < 0 THEN 'bad_duration'
  END AS reason
FROM advertisement a JOIN flats f ON f.id = a.id
LEFT JOIN (SELECT DISTINCT city_id FROM city) c ON c.city_id = f.city_id
LEFT JOIN (SELECT DISTINCT type_id FROM settlement_type) t ON t.type_id = f.type_id
) q
