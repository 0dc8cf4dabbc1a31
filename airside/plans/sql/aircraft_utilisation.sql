SELECT tail_num, flight_month, count(DISTINCT fl_date) AS days_flown, count(*) AS leg_count,
    sum(minutes) / 60 AS block_hours, block_hours / days_flown AS hours_per_day
FROM (
    SELECT *, ends + arr_delay - starts - dep_delay AS minutes
    FROM utc_flights
    WHERE tail_num IS NOT NULL AND minutes > 0
    QUALIFY row_number() OVER (
        PARTITION BY tail_num, fl_date, starts + dep_delay ORDER BY minutes DESC
    ) = 1
)
GROUP BY tail_num, flight_month
