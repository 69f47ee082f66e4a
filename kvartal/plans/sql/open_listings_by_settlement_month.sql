WITH l AS (
  SELECT f.city_id, a.first_day_exposition AS s,
         a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS e
  FROM advertisement a JOIN flats f ON f.id = a.id
),
span AS (
  SELECT date_trunc('month', min(s)) AS m0, date_trunc('month', max(s)) AS m1 FROM l
),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM span, generate_series(span.m0, span.m1, INTERVAL 1 MONTH) g(m)
),
keys AS (SELECT DISTINCT city_id FROM l)
SELECT k.city_id, m.month_end, count(l.s)::BIGINT AS active
FROM keys k CROSS JOIN months m
LEFT JOIN l ON l.city_id IS NOT DISTINCT FROM k.city_id AND l.s <= m.month_end
           AND (l.e IS NULL OR m.month_end < l.e)
GROUP BY k.city_id, m.month_end
ORDER BY k.city_id NULLS LAST, m.month_end
