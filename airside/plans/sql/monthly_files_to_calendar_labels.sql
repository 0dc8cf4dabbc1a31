SELECT f.* EXCLUDE (file_name),
    w.description AS dow, m.description AS month_name, q.description AS quarter_name
FROM delivered f
LEFT JOIN weekday_codes w ON w.code = f.day_of_week
LEFT JOIN month_codes m ON m.code = f.month
LEFT JOIN quarter_codes q ON q.code = f.quarter
