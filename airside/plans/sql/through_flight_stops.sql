SELECT DISTINCT fl_date, airline_id, fl_num, tail_num, a.origin_airport_id AS from_airport_id,
    a.dest_airport_id AS stop_airport_id, b.dest_airport_id AS to_airport_id,
    (b.departs - a.arrives)::INT AS ground_minutes
FROM timed_flights a JOIN timed_flights b USING (fl_date, airline_id, fl_num, tail_num)
WHERE b.origin_airport_id = a.dest_airport_id AND b.departs > a.arrives AND b.arrives IS NOT NULL
    AND a.origin_airport_id <> a.dest_airport_id AND b.origin_airport_id <> b.dest_airport_id
