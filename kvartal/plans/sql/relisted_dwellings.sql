SELECT min(id) AS first_id, count(*)::BIGINT AS copies, list_sort(list(id)) AS ids
FROM flats WHERE total_area IS NOT NULL
GROUP BY city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000
HAVING count(*) >= 2
ORDER BY first_id
