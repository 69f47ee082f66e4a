WITH listed AS (
  SELECT f.*, CASE WHEN f.total_area IS NULL THEN f.id END AS single, a.first_day_exposition AS start,
         CAST(a.first_day_exposition + CAST(floor(a.days_exposition) AS INTEGER) AS DATE) AS ending
  FROM advertisement a JOIN flats f ON f.id = a.id
),
ordered AS (
  SELECT *, max(coalesce(ending, DATE '9999-12-31')) OVER (
    PARTITION BY city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000, single ORDER BY start, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM listed
),
numbered AS (
  SELECT *, sum(CASE WHEN start - latest <= 90 THEN 0 ELSE 1 END) OVER (
    PARTITION BY city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000, single ORDER BY start, id) AS attempt
  FROM ordered
)
SELECT arg_min(id, (start, id)) AS first_id, count(*) AS listings, min(start) AS started,
  CASE WHEN count(ending) = count(*) THEN max(ending) END AS ended,
  CAST(CASE WHEN count(ending) = count(*) THEN max(ending) END - min(start) AS INTEGER) AS days
FROM numbered GROUP BY city_id, type_id, total_area, rooms, balcony, ceiling_height, floor, parks_around3000, single, attempt
