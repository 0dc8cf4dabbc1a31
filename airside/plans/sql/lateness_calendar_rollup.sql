SELECT depth, quarter, month, day_of_week, q.description AS quarter_name,
    m.description AS month_name, w.description AS dow, flight_count, judged_count, late_count,
    late_rate
FROM (
    SELECT
        (3 - grouping(quarter) - grouping(month) - grouping(day_of_week))::INT AS depth,
        quarter, month, day_of_week,
        count(*) AS flight_count,
        count(late) AS judged_count,
        count(*) FILTER (late = 1) AS late_count,
        avg(late) AS late_rate
    FROM timed_flights
    GROUP BY ROLLUP (quarter, month, day_of_week)
    HAVING count(*) > 0
)
LEFT JOIN quarter_codes q ON q.code = quarter
LEFT JOIN month_codes m ON m.code = month
LEFT JOIN weekday_codes w ON w.code = day_of_week
