SELECT
    origin_airport_id,
    to_timestamp((floor(epoch_us(event_time) / 900000000) - quarters_back) * 900) AS window_start,
    count(*) FILTER (event_kind = 'departed') AS departed_count,
    count(*) FILTER (event_kind = 'cancelled') AS cancelled_count,
    count(*) FILTER (event_kind = 'departed' AND dep_delay >= 15) AS delayed_count,
    max(dep_delay) FILTER (event_kind = 'departed') AS max_dep_delay
FROM timed_messages, range(4) windows(quarters_back)
WHERE NOT sent_late AND event_kind IN ('departed', 'cancelled')
GROUP BY origin_airport_id, window_start
