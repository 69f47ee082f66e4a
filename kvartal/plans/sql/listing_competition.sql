-- Offers that stood on each listing's publication day, counted pair by pair.
WITH listed AS (
    SELECT a.id, a.days_exposition, f.city_id, f.rooms, a.first_day_exposition::DATE AS day,
           a.first_day_exposition::DATE + floor(a.days_exposition)::INTEGER AS gone,
           a.last_price / nullif(f.total_area, 0) AS price_m2,
           row_number() OVER () AS listing
    FROM advertisement a JOIN flats f ON a.id = f.id
)
SELECT l.id, any_value(l.days_exposition) AS days_exposition, any_value(l.price_m2) AS price_m2,
       count(r.listing) AS rivals, count(r.price_m2) AS priced_rivals,
       CASE WHEN any_value(l.price_m2) IS NOT NULL THEN count(*) FILTER (r.price_m2 < l.price_m2) END AS cheaper_rivals
FROM listed l
LEFT JOIN listed r ON r.city_id = l.city_id AND r.rooms = l.rooms AND r.day <= l.day
    AND (r.gone IS NULL OR r.gone > l.day) AND r.listing <> l.listing
GROUP BY l.id, l.listing
