WITH days AS (
    SELECT airline_id, fl_num, origin_airport_id, dest_airport_id, flight_date,
        min([crs_dep_time, crs_arr_time]) AS times, count(arr_delay) AS judged,
        count(*) FILTER (arr_delay >= 15) AS delayed
    FROM timed_flights
    WHERE arrives IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY airline_id, fl_num, origin_airport_id, dest_airport_id ORDER BY flight_date
    ) - row_number() OVER (
        PARTITION BY airline_id, fl_num, origin_airport_id, dest_airport_id, times
        ORDER BY flight_date
    ) AS run
    FROM days
)
SELECT
    airline_id, fl_num, origin_airport_id, dest_airport_id,
    row_number() OVER (
        PARTITION BY airline_id, fl_num, origin_airport_id, dest_airport_id
        ORDER BY min(flight_date)
    )::INT AS period_no,
    times[1] AS crs_dep_time,
    times[2] AS crs_arr_time,
    min(flight_date) AS first_date,
    max(flight_date) AS last_date,
    count(*) AS day_count,
    sum(delayed) / nullif(sum(judged), 0) AS delayed_share
FROM runs
GROUP BY airline_id, fl_num, origin_airport_id, dest_airport_id, times, run
