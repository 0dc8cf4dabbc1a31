SELECT
    origin_airport_id,
    crs_dep_time // 100 % 24 AS dep_hour,
    count(late) AS judged_count,
    count(*) FILTER (late = 1) AS late_count,
    avg(late) AS late_rate,
    any_value(overall) AS airport_late_rate
FROM (
    SELECT *, avg(late) OVER (PARTITION BY origin_airport_id) AS overall
    FROM timed_flights
    WHERE late IS NOT NULL AND crs_dep_minute IS NOT NULL
)
GROUP BY origin_airport_id, dep_hour
