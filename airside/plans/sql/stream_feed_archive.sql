SELECT * EXCLUDE (sent_late), make_timestamp(epoch_us(event_time))::DATE AS event_date, sent_late
FROM messages
