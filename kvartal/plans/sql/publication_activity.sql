WITH c AS (
SELECT a.id,
  month(a.first_day_exposition) AS pub_m,
  month(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER)) AS rem_m,
  CASE WHEN f.total_area <> 0 AND a.last_price IS NOT NULL THEN
    (sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((2 * 1 * abs(CAST(round(a.last_price * 10000) AS HUGEINT)) + abs(CAST(round(f.total_area * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f.total_area * 10000) AS HUGEINT))))) END AS pps,
  f.total_area
FROM advertisement a JOIN flats f ON f.id = a.id 
), p AS (
  SELECT pub_m AS m, count(*) AS cnt,
    CASE WHEN count(pps) > 0 THEN sign(sum(pps)) * ((2 * 10 * abs(sum(pps)) + count(pps)) // (2 * count(pps))) / 10.0 END AS avg_price,
    CASE WHEN count(total_area) > 0 THEN sign(sum(CAST(round(total_area * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(total_area * 10000) AS HUGEINT))) + 10000 * count(total_area)) // (2 * 10000 * count(total_area))) / 10.0 END AS avg_area,
    sum(count(*)) OVER () AS total
  FROM c GROUP BY pub_m)
SELECT ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][m] AS publication_month, cnt::BIGINT AS publication_count, avg_price, avg_area
FROM p ORDER BY publication_month
