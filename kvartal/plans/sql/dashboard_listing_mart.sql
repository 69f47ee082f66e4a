SELECT a.id, CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region, c.city, t.type, a.first_day_exposition,
  CAST(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS DATE) AS removal_date, a.days_exposition,
  CASE WHEN a.days_exposition IS NULL THEN NULL
       WHEN a.days_exposition BETWEEN 1 AND 30 THEN 'Месяц'
       WHEN a.days_exposition BETWEEN 31 AND 90 THEN 'Квартал'
       WHEN a.days_exposition BETWEEN 91 AND 180 THEN 'Полгода'
       ELSE 'Более полугода' END AS duration_category,
  a.last_price, CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS price_m2,
  f.total_area, f.rooms, f.balcony, f.ceiling_height, f.floor, f.parks_around3000
FROM advertisement a JOIN flats f ON f.id = a.id
LEFT JOIN city c ON c.city_id = f.city_id LEFT JOIN settlement_type t ON t.type_id = f.type_id
