WITH s AS (SELECT a.id, 
  CAST(round(a.last_price * 10000) AS HUGEINT) AS p4,
  CAST(round(f.total_area * 10000) AS HUGEINT) AS a4 FROM advertisement a JOIN flats f ON f.id = a.id)
SELECT id,
  CASE WHEN a4 <> 0 THEN (sign(p4) * sign(a4) * ((2 * 100 * abs(p4) + abs(a4)) // (2 * abs(a4)))) / 100.0 END AS price_m2_2dp,
  CASE WHEN a4 <> 0 THEN CAST((sign(p4) * sign(a4) * ((2 * 1 * abs(p4) + abs(a4)) // (2 * abs(a4)))) AS DOUBLE) END AS price_m2_int,
  CASE WHEN a4 <> 0 THEN CAST((sign(p4) * sign(a4) * ((abs(p4) // abs(a4)) + CASE WHEN 2 * (abs(p4) - (abs(p4) // abs(a4)) * abs(a4)) > abs(a4) THEN 1 WHEN 2 * (abs(p4) - (abs(p4) // abs(a4)) * abs(a4)) = abs(a4) THEN (abs(p4) // abs(a4)) % 2 ELSE 0 END)) AS DOUBLE) END AS price_m2_even
FROM s
