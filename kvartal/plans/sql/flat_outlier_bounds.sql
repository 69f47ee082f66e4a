SELECT quantile_disc(total_area, 0.99) AS total_area_limit,
       quantile_disc(rooms, 0.99) AS rooms_limit,
       quantile_disc(balcony, 0.99) AS balcony_limit,
       quantile_disc(ceiling_height, 0.99) AS ceiling_height_limit_h,
       quantile_disc(ceiling_height, 0.01) AS ceiling_height_limit_l,
       quantile_disc(floor, 0.99) AS floor_limit
FROM flats
