SELECT min(first_day_exposition) AS min_d,
       max(first_day_exposition) AS max_id
FROM advertisement
