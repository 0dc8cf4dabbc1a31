WITH legs AS (
    SELECT DISTINCT tail_num, departs, arrives, origin_airport_id, dest_airport_id
    FROM timed_flights
    WHERE tail_num IS NOT NULL AND arrives IS NOT NULL
), stays AS (
    SELECT dest_airport_id AS airport_id, arrives, lead(departs) OVER aircraft AS leaves
    FROM legs
    WINDOW aircraft AS (
        PARTITION BY tail_num ORDER BY departs, arrives, origin_airport_id, dest_airport_id
    )
    QUALIFY lead(origin_airport_id) OVER aircraft = dest_airport_id AND leaves > arrives
), moments AS (
    SELECT DISTINCT airport_id, moment, floor(moment / 1440)::BIGINT * 1440 AS midnight
    FROM (SELECT airport_id, unnest([arrives, leaves]) AS moment FROM stays)
), counts AS (
    SELECT airport_id, midnight, moment,
        count(*) FILTER (arrives = moment) AS arriving,
        count(*) FILTER (arrives < midnight AND leaves >= midnight) AS overnight,
        count(*) FILTER (arrives <= moment AND leaves > moment) AS parked
    FROM moments JOIN stays USING (airport_id)
    GROUP BY ALL
)
SELECT airport_id, DATE '1970-01-01' + (midnight // 1440)::INT AS local_date,
    sum(arriving)::BIGINT AS arrival_count,
    max(overnight) AS overnight_count,
    max(greatest(overnight, parked)) AS peak_count
FROM counts
GROUP BY ALL
