SELECT
    airline_id,
    fl_date,
    count(*) FILTER (NOT amended) AS flights_before,
    count(*) FILTER (amended) AS flights_after,
    count(*) FILTER (NOT amended AND late = 1) AS late_before,
    count(*) FILTER (amended AND late = 1) AS late_after
FROM (
    SELECT airline_id, fl_date, late, false AS amended FROM timed_flights
    UNION ALL
    SELECT airline_id, fl_date, late, true
    FROM timed_flights ANTI JOIN winners USING (fl_date, airline_id, fl_num, origin_airport_id)
    UNION ALL
    SELECT airline_id, fl_date, late, true FROM timed_winners WHERE change_type = 'upsert'
)
GROUP BY airline_id, fl_date
HAVING flights_before <> flights_after OR late_before <> late_after
