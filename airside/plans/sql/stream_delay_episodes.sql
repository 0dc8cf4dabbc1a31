WITH incidents AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
        PARTITION BY origin_airport_id ORDER BY event_time
    ) AS gap
    FROM timed_messages
    WHERE NOT sent_late
        AND (event_kind = 'cancelled' OR event_kind = 'departed' AND dep_delay >= 15)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (
        PARTITION BY origin_airport_id ORDER BY event_time
    ) AS episode
    FROM incidents
)
SELECT
    origin_airport_id,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time,
    count(*) AS incident_count,
    count(*) FILTER (event_kind = 'cancelled') AS cancelled_count,
    coalesce(sum(dep_delay) FILTER (event_kind = 'departed'), 0)::BIGINT AS delay_minutes
FROM numbered
GROUP BY origin_airport_id, episode
