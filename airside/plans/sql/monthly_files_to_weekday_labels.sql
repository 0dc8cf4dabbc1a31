SELECT day_of_week, description AS dow
FROM delivered LEFT JOIN weekday_codes ON code = day_of_week
