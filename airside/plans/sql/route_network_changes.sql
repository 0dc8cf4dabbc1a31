WITH counted AS (
    SELECT airline_id, origin_airport_id, dest_airport_id,
        date_trunc('month', flight_date)::DATE AS first_day,
        count(DISTINCT (fl_date, fl_num)) AS flight_count
    FROM timed_flights
    WHERE flight_date IS NOT NULL AND origin_airport_id <> dest_airport_id
    GROUP BY ALL
), a_month_ago AS (
    SELECT airline_id, origin_airport_id, dest_airport_id,
        (first_day + INTERVAL 1 MONTH)::DATE AS first_day, flight_count AS previous_count
    FROM counted
), opening AS (
    SELECT airline_id, origin_airport_id, dest_airport_id, min(first_day) AS opened
    FROM counted
    GROUP BY ALL
)
SELECT
    airline_id,
    origin_airport_id,
    dest_airport_id,
    strftime(first_day, '%Y-%m') AS flight_month,
    CASE
        WHEN flight_count IS NULL THEN 'dropped'
        WHEN previous_count IS NOT NULL THEN 'kept'
        WHEN opened < first_day THEN 'resumed'
        ELSE 'opened'
    END AS route_status,
    coalesce(flight_count, 0) AS flight_count,
    coalesce(previous_count, 0) AS previous_count
FROM counted
FULL JOIN a_month_ago USING (airline_id, origin_airport_id, dest_airport_id, first_day)
JOIN opening USING (airline_id, origin_airport_id, dest_airport_id)
WHERE first_day > (SELECT min(first_day) FROM counted)
    AND first_day <= (SELECT max(first_day) FROM counted)
