SELECT quantile_cont(a.last_price, 0.01) AS min_price, quantile_cont(a.last_price, 0.99) AS max_price,
       quantile_cont(f.total_area, 0.01) AS min_area, quantile_cont(f.total_area, 0.99) AS max_area
FROM advertisement a JOIN flats f ON f.id = a.id
