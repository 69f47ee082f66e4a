WITH span AS (
  SELECT date_trunc('month', min(first_day_exposition)) AS m0, date_trunc('month', max(first_day_exposition)) AS m1
  FROM advertisement
),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM span, generate_series(span.m0, span.m1, INTERVAL 1 MONTH) g(m)
),
l AS (
  SELECT a.first_day_exposition AS s,
         a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS e,
         coalesce(f.city_id = '6X8I', FALSE) AS core
  FROM advertisement a LEFT JOIN flats f ON f.id = a.id
)
SELECT m.month_end,
  count_if(l.s <= m.month_end AND (l.e IS NULL OR m.month_end < l.e))::BIGINT AS active,
  count_if(l.s <= m.month_end AND (l.e IS NULL OR m.month_end < l.e) AND l.core)::BIGINT AS active_core
FROM months m CROSS JOIN l
GROUP BY m.month_end ORDER BY m.month_end
