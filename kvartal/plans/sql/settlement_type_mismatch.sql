WITH counts AS (
  SELECT city_id, type_id, count(*) AS n
  FROM flats WHERE city_id IS NOT NULL AND type_id IS NOT NULL
  GROUP BY city_id, type_id
),
usual AS (
  SELECT city_id, type_id AS usual_type_id
  FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, type_id) AS rk FROM counts)
  WHERE rk = 1
),
j AS (
  SELECT f.city_id, u.usual_type_id, f.type_id
  FROM flats f LEFT JOIN usual u ON u.city_id = f.city_id
  WHERE f.city_id IS NOT NULL
)
SELECT city_id, usual_type_id, count(*)::BIGINT AS flats,
  count_if(type_id IS NOT NULL AND type_id <> usual_type_id)::BIGINT AS mismatched,
  CASE WHEN count(type_id) > 0 THEN
    (2 * 10000 * count_if(type_id IS NOT NULL AND type_id <> usual_type_id) + count(type_id))
      // (2 * count(type_id)) / 100.0 END AS share
FROM j GROUP BY city_id, usual_type_id
ORDER BY city_id
