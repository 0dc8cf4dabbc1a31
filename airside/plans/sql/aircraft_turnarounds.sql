SELECT
    tail_num,
    (row_number() OVER aircraft)::INT AS leg_no,
    dest_airport_id AS arrival_airport_id,
    TIMESTAMP '1970-01-01' + to_minutes(arrives) AS arrives_at,
    lead(origin_airport_id) OVER aircraft AS next_origin_id,
    TIMESTAMP '1970-01-01' + to_minutes(lead(departs) OVER aircraft) AS next_departs_at,
    CASE WHEN lead(origin_airport_id) OVER aircraft = dest_airport_id
        THEN lead(departs) OVER aircraft - arrives END AS ground_minutes
FROM (
    SELECT DISTINCT tail_num, departs, arrives, origin_airport_id, dest_airport_id
    FROM timed_flights
    WHERE tail_num IS NOT NULL AND arrives IS NOT NULL
)
WINDOW aircraft AS (
    PARTITION BY tail_num ORDER BY departs, arrives, origin_airport_id, dest_airport_id
)
QUALIFY next_origin_id IS NOT NULL
