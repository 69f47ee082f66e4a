SELECT first_day_exposition AS day, count(*)::BIGINT AS published, count(days_exposition)::BIGINT AS closed
FROM advertisement GROUP BY day ORDER BY day
