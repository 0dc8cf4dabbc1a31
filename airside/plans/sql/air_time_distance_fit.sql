SELECT
    airline_id,
    count(*) AS flight_count,
    CASE WHEN count(DISTINCT distance) > 1 THEN regr_intercept(air_minutes, distance) END
        AS intercept_minutes,
    CASE WHEN count(DISTINCT distance) > 1 THEN regr_slope(air_minutes, distance) END
        AS minutes_per_mile,
    CASE WHEN count(DISTINCT distance) > 1 AND count(DISTINCT air_minutes) > 1
        THEN regr_r2(air_minutes, distance) END AS r_squared
FROM (
    SELECT *, ((on_minute - off_minute - dest_offset + origin_offset) % 1440 + 1440) % 1440
        AS air_minutes
    FROM utc_flights
)
WHERE air_minutes IS NOT NULL AND distance > 0 AND isfinite(distance)
GROUP BY airline_id
