SELECT f.*, w.description AS dow, m.description AS month_name, q.description AS quarter_name,
    a.description AS airline_name, o.description AS origin_name, d.description AS dest_name
FROM flights f
LEFT JOIN weekday_codes w ON w.code = f.day_of_week
LEFT JOIN month_codes m ON m.code = f.month
LEFT JOIN quarter_codes q ON q.code = f.quarter
LEFT JOIN airline_codes a ON a.code = f.airline_id
LEFT JOIN airport_codes o ON o.code = f.origin_airport_id
LEFT JOIN airport_codes d ON d.code = f.dest_airport_id
