SELECT
    airline_id,
    day_of_week,
    description AS dow,
    count(*) AS arrival_count,
    count(late) AS judged_count,
    count(*) FILTER (late = 1) AS late_count,
    avg(late) AS late_rate
FROM timed_messages LEFT JOIN weekday_codes ON code = day_of_week
WHERE event_kind = 'arrived'
GROUP BY airline_id, day_of_week, description
