SELECT
  min(total_area) AS min_area,
  max(total_area) AS max_area,
  CASE WHEN count(total_area) > 0 THEN sign(sum(CAST(round(total_area * 10000) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(round(total_area * 10000) AS HUGEINT))) + 10000 * count(total_area)) // (2 * 10000 * count(total_area))) / 100.0 END AS avg_area,
  quantile_disc(total_area, 0.5) AS mediana_area,
  quantile_disc(total_area, 0.99) AS perc99_area,
  min(rooms) AS min_rooms,
  max(rooms) AS max_rooms,
  CASE WHEN count(rooms) > 0 THEN sign(sum(CAST(round(rooms * 10000) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(round(rooms * 10000) AS HUGEINT))) + 10000 * count(rooms)) // (2 * 10000 * count(rooms))) / 100.0 END AS avg_rooms,
  quantile_disc(rooms, 0.5) AS mediana_rooms,
  quantile_disc(rooms, 0.99) AS perc99_rooms,
  min(balcony) AS min_balcony,
  max(balcony) AS max_balcony,
  CASE WHEN count(balcony) > 0 THEN sign(sum(CAST(round(balcony * 10000) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(round(balcony * 10000) AS HUGEINT))) + 10000 * count(balcony)) // (2 * 10000 * count(balcony))) / 100.0 END AS avg_balcony,
  quantile_disc(balcony, 0.5) AS mediana_balcony,
  quantile_disc(balcony, 0.99) AS perc99_balcony,
  min(ceiling_height) AS min_ceiling_height,
  max(ceiling_height) AS max_ceiling_height,
  CASE WHEN count(ceiling_height) > 0 THEN sign(sum(CAST(round(ceiling_height * 10000) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(round(ceiling_height * 10000) AS HUGEINT))) + 10000 * count(ceiling_height)) // (2 * 10000 * count(ceiling_height))) / 100.0 END AS avg_ceiling_height,
  quantile_disc(ceiling_height, 0.5) AS mediana_ceiling_height,
  quantile_disc(ceiling_height, 0.99) AS perc99_ceiling_height,
  min(floor) AS min_floor,
  max(floor) AS max_floor,
  CASE WHEN count(floor) > 0 THEN sign(sum(CAST(round(floor * 10000) AS HUGEINT))) * ((2 * 100 * abs(sum(CAST(round(floor * 10000) AS HUGEINT))) + 10000 * count(floor)) // (2 * 10000 * count(floor))) / 100.0 END AS avg_floor,
  quantile_disc(floor, 0.5) AS mediana_floor,
  quantile_disc(floor, 0.99) AS perc99_floor
FROM advertisement a JOIN flats f ON f.id = a.id
