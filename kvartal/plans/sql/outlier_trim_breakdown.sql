WITH b AS (
SELECT quantile_disc(total_area, 0.99) AS total_area_limit,
       quantile_disc(rooms, 0.99) AS rooms_limit,
       quantile_disc(balcony, 0.99) AS balcony_limit,
       quantile_disc(ceiling_height, 0.99) AS ceiling_height_limit_h,
       quantile_disc(ceiling_height, 0.01) AS ceiling_height_limit_l,
       quantile_disc(floor, 0.99) AS floor_limit
FROM flats
),
x AS (
  SELECT
    coalesce(NOT (f.total_area < b.total_area_limit), TRUE) AS f_area,
    f.rooms IS NOT NULL AND NOT coalesce(f.rooms < b.rooms_limit, FALSE) AS f_rooms,
    f.balcony IS NOT NULL AND NOT coalesce(f.balcony < b.balcony_limit, FALSE) AS f_balcony,
    f.ceiling_height IS NOT NULL AND NOT coalesce(f.ceiling_height < b.ceiling_height_limit_h
        AND f.ceiling_height > b.ceiling_height_limit_l, FALSE) AS f_ceiling
  FROM flats f CROSS JOIN b
),
c AS (
  SELECT count(*) AS n, count_if(f_area) AS a, count_if(f_rooms) AS r, count_if(f_balcony) AS bl,
         count_if(f_ceiling) AS ch, count_if(f_area OR f_rooms OR f_balcony OR f_ceiling) AS al
  FROM x
),
u AS (
  SELECT 'total_area' AS rule_name, a AS failing, n FROM c UNION ALL
  SELECT 'rooms', r, n FROM c UNION ALL
  SELECT 'balcony', bl, n FROM c UNION ALL
  SELECT 'ceiling_height', ch, n FROM c UNION ALL
  SELECT 'all', al, n FROM c
)
SELECT rule_name, failing::BIGINT AS failing,
  CASE WHEN n > 0 THEN (2 * 10000 * failing + n) // (2 * n) / 100.0 END AS share
FROM u
