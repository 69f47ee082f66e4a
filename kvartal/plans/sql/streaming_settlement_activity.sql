SELECT f.city_id, count(*)::BIGINT AS published, count(a.days_exposition)::BIGINT AS removed,
  count_if(a.days_exposition IS NULL)::BIGINT AS open
FROM advertisement a JOIN flats f ON f.id = a.id GROUP BY f.city_id
