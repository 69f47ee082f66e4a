WITH c AS (
SELECT a.id,
  month(a.first_day_exposition) AS pub_m,
  month(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER)) AS rem_m,
  CASE WHEN f.total_area <> 0 AND a.last_price IS NOT NULL THEN
    (sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((2 * 1 * abs(CAST(round(a.last_price * 10000) AS HUGEINT)) + abs(CAST(round(f.total_area * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f.total_area * 10000) AS HUGEINT))))) END AS pps,
  f.total_area
FROM advertisement a JOIN flats f ON f.id = a.id 
)
SELECT id, ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][pub_m] AS month_pub, ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][rem_m] AS month_rem,
       CAST(pps AS DOUBLE) AS price_per_sq, total_area
FROM c
