SELECT t.type, count(*)::BIGINT AS flats, count(f.ceiling_height)::BIGINT AS measured,
  quantile_disc(f.ceiling_height, 0.01) AS p01, quantile_disc(f.ceiling_height, 0.5) AS p50,
  quantile_disc(f.ceiling_height, 0.99) AS p99,
  count_if(f.ceiling_height < 2 OR f.ceiling_height > 6)::BIGINT AS implausible
FROM flats f JOIN settlement_type t ON t.type_id = f.type_id
GROUP BY t.type
