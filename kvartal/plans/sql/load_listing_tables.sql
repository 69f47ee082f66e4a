SELECT 'flats' AS table_name, count(*)::BIGINT AS row_count, count_if(id IS NULL)::BIGINT AS null_keys,
       (count(id) - count(DISTINCT id))::BIGINT AS repeated_keys FROM flats
UNION ALL
SELECT 'advertisement', count(*), count_if(id IS NULL), count(id) - count(DISTINCT id) FROM advertisement
UNION ALL
SELECT 'city', count(*), count_if(city_id IS NULL), count(city_id) - count(DISTINCT city_id) FROM city
UNION ALL
SELECT 'settlement_type', count(*), count_if(type_id IS NULL), count(type_id) - count(DISTINCT type_id)
FROM settlement_type
