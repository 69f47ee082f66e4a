WITH c AS (SELECT city_id, rooms, count(*) AS flats FROM flats GROUP BY city_id, rooms)
SELECT city_id, rooms, flats::BIGINT AS flats,
  (2 * 10000 * flats + sum(flats) OVER (PARTITION BY city_id)) // (2 * sum(flats) OVER (PARTITION BY city_id)) / 100.0 AS share
FROM c
