WITH bad_months AS (
    SELECT airline_id, fl_num, origin_airport_id, dest_airport_id,
        date_trunc('month', flight_date) AS month_start, count(*) AS judged, sum(late) AS found_late
    FROM timed_flights
    WHERE late IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10 AND avg(late) > 0.5
), runs AS (
    SELECT *, month_start - to_months(row_number() OVER (
        PARTITION BY airline_id, fl_num, origin_airport_id, dest_airport_id ORDER BY month_start
    )::INT) AS run
    FROM bad_months
)
SELECT airline_id, fl_num, origin_airport_id, dest_airport_id,
    strftime(min(month_start), '%Y-%m') AS first_month,
    strftime(max(month_start), '%Y-%m') AS last_month,
    count(*)::INT AS month_count,
    sum(judged)::BIGINT AS judged_count,
    sum(found_late)::BIGINT AS late_count
FROM runs
GROUP BY airline_id, fl_num, origin_airport_id, dest_airport_id, run
