SELECT
    airline_id,
    count(*) FILTER (late = 1 AND arr_delay > 0) AS both_late,
    count(*) FILTER (late = 0 AND arr_delay <= 0) AS neither_late,
    count(*) FILTER (late = 0 AND arr_delay > 0) AS missed_late,
    count(*) FILTER (late = 1 AND arr_delay <= 0) AS false_late,
    (missed_late + false_late) / count(*) AS error_rate
FROM timed_flights
WHERE arr_delay IS NOT NULL
GROUP BY airline_id
