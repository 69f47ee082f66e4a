SELECT id, first_day_exposition, days_exposition, last_price FROM advertisement WHERE id IS NOT NULL
