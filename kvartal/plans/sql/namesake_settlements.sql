WITH n AS (
  SELECT city, count(DISTINCT city_id)::BIGINT AS keys, list_sort(list(DISTINCT city_id)) AS city_ids
  FROM city WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT city_id) >= 2
)
SELECT n.city, n.keys, n.city_ids,
  (SELECT count(*) FROM flats f JOIN city c ON c.city_id = f.city_id WHERE c.city = n.city)::BIGINT AS flats
FROM n ORDER BY n.city
