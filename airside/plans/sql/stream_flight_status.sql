SELECT fl_date, airline_id, fl_num, origin_airport_id, message_id, event_kind, event_time,
    tail_num, dep_time, arr_time, min(event_time) OVER flight AS first_event_time
FROM messages
WINDOW flight AS (PARTITION BY fl_date, airline_id, fl_num, origin_airport_id)
QUALIFY row_number() OVER (flight ORDER BY event_time DESC, message_id DESC) = 1
