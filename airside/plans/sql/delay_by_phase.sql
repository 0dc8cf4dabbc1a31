SELECT
    airline_id,
    count(*) AS flight_count,
    avg(arr_delay) AS mean_arr_delay,
    avg(dep_delay) AS at_gate,
    avg(extra_out) AS taxiing_out,
    avg(arr_delay - dep_delay - extra_out - extra_in) AS en_route,
    avg(extra_in) AS taxiing_in
FROM (
    SELECT
        *,
        taxi_out - quantile_disc(taxi_out, 0.5) OVER (PARTITION BY origin_airport_id) AS extra_out,
        taxi_in - quantile_disc(taxi_in, 0.5) OVER (PARTITION BY dest_airport_id) AS extra_in
    FROM timed_flights
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
        AND taxi_out BETWEEN 0 AND 300 AND taxi_in BETWEEN 0 AND 300
)
GROUP BY airline_id
