SELECT CASE WHEN count(*) > 0 THEN
         (2 * 100 * 100 * count_if(c.city = 'Санкт-Петербург') + count(*)) // (2 * count(*)) / 100.0
       END AS spb_share
FROM flats f JOIN city c ON c.city_id = f.city_id
