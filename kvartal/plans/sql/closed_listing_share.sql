SELECT CASE WHEN count(*) > 0 THEN
         (2 * 100 * 100 * count(days_exposition) + count(*)) // (2 * count(*)) / 100.0
       END AS percent_sold
FROM advertisement
