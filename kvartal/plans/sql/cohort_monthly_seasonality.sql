WITH cohort AS (
WITH b AS (
  SELECT quantile_cont(a.last_price, 0.01) AS min_price, quantile_cont(a.last_price, 0.99) AS max_price,
         quantile_cont(f.total_area, 0.01) AS min_area, quantile_cont(f.total_area, 0.99) AS max_area
  FROM advertisement a JOIN flats f ON f.id = a.id
)
SELECT a.id
FROM advertisement a
JOIN flats f ON f.id = a.id
JOIN city c ON c.city_id = f.city_id
JOIN settlement_type t ON t.type_id = f.type_id
CROSS JOIN b
WHERE t.type = 'город'
  AND year(a.first_day_exposition) BETWEEN 2015 AND 2018
  AND a.last_price BETWEEN b.min_price AND b.max_price
  AND f.total_area BETWEEN b.min_area AND b.max_area
), c AS (
SELECT a.id,
  month(a.first_day_exposition) AS pub_m,
  month(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER)) AS rem_m,
  CASE WHEN f.total_area <> 0 AND a.last_price IS NOT NULL THEN
    (sign(CAST(round(a.last_price * 10000) AS HUGEINT)) * sign(CAST(round(f.total_area * 10000) AS HUGEINT)) * ((2 * 1 * abs(CAST(round(a.last_price * 10000) AS HUGEINT)) + abs(CAST(round(f.total_area * 10000) AS HUGEINT))) // (2 * abs(CAST(round(f.total_area * 10000) AS HUGEINT))))) END AS pps,
  f.total_area
FROM advertisement a JOIN flats f ON f.id = a.id WHERE a.id IN (SELECT id FROM cohort)
), p AS (
  SELECT pub_m AS m, count(*) AS cnt,
    CASE WHEN count(pps) > 0 THEN sign(sum(pps)) * ((2 * 10 * abs(sum(pps)) + count(pps)) // (2 * count(pps))) / 10.0 END AS avg_price,
    CASE WHEN count(total_area) > 0 THEN sign(sum(CAST(round(total_area * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(total_area * 10000) AS HUGEINT))) + 10000 * count(total_area)) // (2 * 10000 * count(total_area))) / 10.0 END AS avg_area,
    sum(count(*)) OVER () AS total
  FROM c GROUP BY pub_m), r AS (
  SELECT rem_m AS m, count(*) AS cnt,
    CASE WHEN count(pps) > 0 THEN sign(sum(pps)) * ((2 * 10 * abs(sum(pps)) + count(pps)) // (2 * count(pps))) / 10.0 END AS avg_price,
    CASE WHEN count(total_area) > 0 THEN sign(sum(CAST(round(total_area * 10000) AS HUGEINT))) * ((2 * 10 * abs(sum(CAST(round(total_area * 10000) AS HUGEINT))) + 10000 * count(total_area)) // (2 * 10000 * count(total_area))) / 10.0 END AS avg_area,
    sum(count(*)) OVER () AS total
  FROM c GROUP BY rem_m),
j AS (
  SELECT p.m, p.cnt AS pc, p.total AS pt, p.avg_price AS pa, p.avg_area AS par,
         r.cnt AS rc, r.total AS rt, r.avg_price AS ra, r.avg_area AS rar
  FROM p JOIN r ON p.m = r.m
)
SELECT rank() OVER (ORDER BY pc DESC)::BIGINT AS pub_rank,
  ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][m] AS publication_month, pc::BIGINT AS publication_count,
  (2 * 10 * 100 * pc + pt) // (2 * pt) / 10.0 AS pub_share,
  pa AS avg_price, par AS avg_area,
  rank() OVER (ORDER BY rc DESC)::BIGINT AS rem_rank,
  ['Январь','Февраль','Март','Апрель','Май','Июнь','Июль','Август','Сентябрь','Октябрь','Ноябрь','Декабрь'][m] AS removal_month, rc::BIGINT AS removal_count,
  (2 * 10 * 100 * rc + rt) // (2 * rt) / 10.0 AS rem_share,
  ra AS avg_price_rem, rar AS avg_area_rem
FROM j ORDER BY publication_month
