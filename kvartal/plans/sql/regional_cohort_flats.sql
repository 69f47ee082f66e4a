SELECT id FROM (
WITH b AS (
SELECT quantile_disc(total_area, 0.99) AS total_area_limit,
       quantile_disc(rooms, 0.99) AS rooms_limit,
       quantile_disc(balcony, 0.99) AS balcony_limit
FROM flats
)
SELECT f.* FROM flats f CROSS JOIN b
WHERE f.total_area < b.total_area_limit
  AND (f.rooms < b.rooms_limit OR f.rooms IS NULL)
  AND (f.balcony < b.balcony_limit OR f.balcony IS NULL)
  AND f.city_id <> '6X8I'
) x
