WITH offers AS (
    SELECT origin_airport_id, dest_airport_id, airline_id, count(*) AS flown,
        count(arr_delay) AS judged, count(*) FILTER (arr_delay >= 15) AS delayed
    FROM timed_flights
    GROUP BY ALL
)
SELECT
    origin_airport_id, dest_airport_id, own.airline_id,
    count(*) AS rival_count,
    own.flown AS flight_count,
    own.flown / (own.flown + sum(rival.flown)) AS flight_share,
    own.delayed / nullif(own.judged, 0) AS delayed_share,
    sum(rival.delayed) / nullif(sum(rival.judged), 0) AS rivals_delayed_share
FROM offers own JOIN offers rival USING (origin_airport_id, dest_airport_id)
WHERE rival.airline_id <> own.airline_id
GROUP BY origin_airport_id, dest_airport_id, own.airline_id, own.flown, own.judged, own.delayed
