WITH uses AS (
    SELECT airline_id, carrier, min(flight_date) AS first_date, max(flight_date) AS last_date,
        count(*) AS flight_count
    FROM timed_flights
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    last_date = (SELECT max(last_date) FROM uses WHERE airline_id = own.airline_id) AS is_current,
    (SELECT count(*) > 1 FROM uses WHERE carrier = own.carrier) AS is_shared
FROM uses own
