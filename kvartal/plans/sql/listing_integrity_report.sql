WITH fc AS (SELECT count(*) AS n FROM flats), ac AS (SELECT count(*) AS n FROM advertisement),
checks AS (
  SELECT 'flats_without_advertisement' AS check_name,
         (SELECT count(*) FROM flats f WHERE NOT EXISTS (SELECT 1 FROM advertisement a WHERE a.id = f.id)) AS row_count,
         (SELECT n FROM fc) AS total
  UNION ALL
  SELECT 'advertisement_without_flat',
         (SELECT count(*) FROM advertisement a WHERE NOT EXISTS (SELECT 1 FROM flats f WHERE f.id = a.id)),
         (SELECT n FROM ac)
  UNION ALL
  SELECT 'null_city_key', (SELECT count(*) FROM flats WHERE city_id IS NULL), (SELECT n FROM fc)
  UNION ALL
  SELECT 'unknown_city_key',
         (SELECT count(*) FROM flats f WHERE f.city_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM city c WHERE c.city_id = f.city_id)), (SELECT n FROM fc)
  UNION ALL
  SELECT 'null_type_key', (SELECT count(*) FROM flats WHERE type_id IS NULL), (SELECT n FROM fc)
  UNION ALL
  SELECT 'unknown_type_key',
         (SELECT count(*) FROM flats f WHERE f.type_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM settlement_type t WHERE t.type_id = f.type_id)), (SELECT n FROM fc)
)
SELECT check_name, row_count::BIGINT AS row_count,
  CASE WHEN total > 0 THEN (2 * 10000 * row_count + total) // (2 * total) / 100.0 END AS share
FROM checks
