WITH listed AS (
  SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region, a.days_exposition AS days, f.*,
         CASE WHEN f.total_area <> 0 THEN a.last_price / f.total_area END AS price_m2
  FROM advertisement a JOIN flats f ON f.id = a.id JOIN city c ON c.city_id = f.city_id
  WHERE a.days_exposition IS NOT NULL
),
features AS (
  SELECT region, 'total_area' AS feature, CAST(total_area AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'rooms' AS feature, CAST(rooms AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'balcony' AS feature, CAST(balcony AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'ceiling_height' AS feature, CAST(ceiling_height AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'floor' AS feature, CAST(floor AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'parks_around3000' AS feature, CAST(parks_around3000 AS DOUBLE) AS value, days FROM listed
  UNION ALL SELECT region, 'price_m2' AS feature, CAST(price_m2 AS DOUBLE) AS value, days FROM listed
),
ranked AS (
  SELECT region, feature,
    rank() OVER (PARTITION BY region, feature ORDER BY value) + (count(*) OVER (PARTITION BY region, feature, value) - 1) / 2 AS x,
    rank() OVER (PARTITION BY region, feature ORDER BY days) + (count(*) OVER (PARTITION BY region, feature, days) - 1) / 2 AS y
  FROM features WHERE value IS NOT NULL
),
found AS (
  SELECT region, feature, count(*) AS listings,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
  FROM ranked GROUP BY region, feature
)
SELECT a.region, a.feature, coalesce(f.listings, 0) AS listings, f.correlation
FROM (SELECT DISTINCT region, feature FROM features) a LEFT JOIN found f USING (region, feature)
