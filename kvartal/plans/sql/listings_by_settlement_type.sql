SELECT t.type, count(DISTINCT a.id)::BIGINT AS adv
FROM advertisement a
JOIN flats f ON f.id = a.id
JOIN settlement_type t ON t.type_id = f.type_id
GROUP BY t.type
ORDER BY adv DESC, t.type ASC NULLS LAST
