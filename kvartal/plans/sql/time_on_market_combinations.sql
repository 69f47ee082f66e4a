-- Median days on market for every combination of characteristics met by 1 percent of a region.
WITH closed AS (
    SELECT CASE WHEN c.city = 'Санкт-Петербург' THEN c.city ELSE 'Ленинградская область' END AS region,
           t.type, f.rooms, f.balcony, f.floor, f.parks_around3000, floor(f.total_area / 10) * 10 AS area_from,
           a.days_exposition
    FROM advertisement a JOIN flats f ON a.id = f.id JOIN city c ON f.city_id = c.city_id
    JOIN settlement_type t ON f.type_id = t.type_id
    WHERE a.days_exposition IS NOT NULL
), combined AS (
    SELECT region, type, rooms, balcony, floor, parks_around3000, area_from,
           count(*) AS listings, median(days_exposition) AS median_days,
           grouping(type) + grouping(rooms) + grouping(balcony) + grouping(floor)
               + grouping(parks_around3000) + grouping(area_from) AS unset,
           (type IS NULL)::INT + (rooms IS NULL)::INT + (balcony IS NULL)::INT + (floor IS NULL)::INT
               + (parks_around3000 IS NULL)::INT + (area_from IS NULL)::INT AS empty
    FROM closed
    GROUP BY region, CUBE (type, rooms, balcony, floor, parks_around3000, area_from)
)
SELECT x.region, x.type, x.rooms, x.balcony, x.floor, x.parks_around3000, x.area_from,
       x.listings, x.median_days, x.median_days - r.median_days AS difference
FROM combined x JOIN combined r ON x.region = r.region AND r.unset = 6
WHERE x.unset = x.empty AND x.listings * 100 >= r.listings
