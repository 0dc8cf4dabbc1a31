WITH kept AS (FROM messages WHERE NOT sent_late)
SELECT message_id, fl_date, airline_id, fl_num, origin_airport_id, tail_num,
    event_time AS departed_at
FROM kept departure
WHERE event_kind = 'departed'
    AND event_time + INTERVAL 14 HOUR < (SELECT max(event_time) FROM kept)
    AND NOT EXISTS (
        FROM kept answer
        WHERE answer.event_kind IN ('arrived', 'diverted')
            AND answer.fl_date = departure.fl_date AND answer.airline_id = departure.airline_id
            AND answer.fl_num = departure.fl_num
            AND answer.origin_airport_id = departure.origin_airport_id
            AND answer.event_time BETWEEN departure.event_time
                AND departure.event_time + INTERVAL 12 HOUR
    )
