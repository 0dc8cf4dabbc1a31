SELECT
    airline_id,
    description AS airline_name,
    count(*) AS flight_count,
    count(late) AS judged_count,
    count(*) FILTER (late = 1) AS late_count,
    count(longer_tt) AS timed_count,
    count(*) FILTER (longer_tt = 1) AS longer_count,
    count(*) FILTER (late = 1 AND longer_tt = 1) AS both_count,
    avg(late) AS late_rate,
    avg(longer_tt) AS longer_rate
FROM timed_flights LEFT JOIN airline_codes ON code = airline_id
GROUP BY airline_id, description
