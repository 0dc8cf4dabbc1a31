SELECT
    airline_id,
    event_kind,
    count(*) AS message_count,
    sum(copies - 1)::BIGINT AS redelivery_count,
    count(*) FILTER (sent_at < event_time) AS sent_early_count,
    count(*) FILTER (sent_late) AS sent_late_count,
    avg((epoch_us(sent_at) - epoch_us(event_time)) / 60000000) AS mean_lag_minutes,
    max((epoch_us(sent_at) - epoch_us(event_time)) / 60000000) AS max_lag_minutes
FROM messages
JOIN (SELECT message_id, count(*) AS copies FROM flight_feed GROUP BY message_id) USING (message_id)
GROUP BY airline_id, event_kind
