-- Flights with their hours, plain flags, minutes of the day, delays and date.
SELECT
    *,
    CASE WHEN crs_dep_time > 100
        THEN (crs_dep_time // 100)::FLOAT + (crs_dep_time % 100)::FLOAT / 60::FLOAT
        ELSE crs_dep_time::FLOAT / 60::FLOAT END AS crs_dep_time_f,
    CASE WHEN dep_time > 100
        THEN (dep_time // 100)::FLOAT + (dep_time % 100)::FLOAT / 60::FLOAT
        ELSE dep_time::FLOAT / 60::FLOAT END AS dep_time_f,
    CASE WHEN crs_arr_time > 100
        THEN (crs_arr_time // 100)::FLOAT + (crs_arr_time % 100)::FLOAT / 60::FLOAT
        ELSE crs_arr_time::FLOAT / 60::FLOAT END AS crs_arr_time_f,
    CASE WHEN arr_time > 100
        THEN (arr_time // 100)::FLOAT + (arr_time % 100)::FLOAT / 60::FLOAT
        ELSE arr_time::FLOAT / 60::FLOAT END AS arr_time_f,
    crs_arr_time_f - crs_dep_time_f AS crs_total_time,
    arr_time_f - dep_time_f AS actual_total_time,
    (arr_time_f > crs_arr_time_f)::INT AS late,
    (actual_total_time > crs_total_time)::INT AS longer_tt,
    CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        THEN crs_dep_time // 100 * 60 + crs_dep_time % 100 END AS crs_dep_minute,
    CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
        THEN dep_time // 100 * 60 + dep_time % 100 END AS dep_minute,
    CASE WHEN wheels_off BETWEEN 0 AND 2400 AND wheels_off % 100 < 60
        THEN wheels_off // 100 * 60 + wheels_off % 100 END AS off_minute,
    CASE WHEN wheels_on BETWEEN 0 AND 2400 AND wheels_on % 100 < 60
        THEN wheels_on // 100 * 60 + wheels_on % 100 END AS on_minute,
    CASE WHEN crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
        THEN crs_arr_time // 100 * 60 + crs_arr_time % 100 END AS crs_arr_minute,
    CASE WHEN arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60
        THEN arr_time // 100 * 60 + arr_time % 100 END AS arr_minute,
    (dep_minute - crs_dep_minute + 1620) % 1440 - 180 AS dep_delay,
    (arr_minute - crs_arr_minute + 1620) % 1440 - 180 AS arr_delay,
    (crs_arr_minute - crs_dep_minute + 1620) % 1440 - 180 AS crs_span,
    CASE WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fl_date >= '0001'
        THEN try_cast(fl_date AS DATE) END AS flight_date,
    coalesce(strftime(flight_date, '%Y-%m'), 'unknown') AS flight_month,
    (flight_date - DATE '1970-01-01') * 1440 + crs_dep_minute AS departs,
    departs + crs_span AS arrives
FROM $source
