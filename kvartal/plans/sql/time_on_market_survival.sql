WITH listed AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region, a.days_exposition IS NOT NULL AS removed,
    CAST(coalesce(floor(a.days_exposition), (SELECT max(first_day_exposition) FROM advertisement) - a.first_day_exposition) AS INTEGER) AS days
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
),
days AS (SELECT DISTINCT region, days FROM listed WHERE removed),
risk AS (
  SELECT d.region, d.days, count(*) AS at_risk, count(*) FILTER (l.removed AND l.days = d.days) AS removed
  FROM days d JOIN listed l ON l.region = d.region AND l.days >= d.days GROUP BY d.region, d.days
)
SELECT region, days, at_risk, removed,
  product(1 - removed / at_risk) OVER (PARTITION BY region ORDER BY days) AS still_listed
FROM risk
