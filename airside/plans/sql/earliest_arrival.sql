WITH RECURSIVE legs AS (
    SELECT fl_date, origin_airport_id, dest_airport_id, crs_dep_minute AS leaves,
        crs_dep_minute + crs_span AS lands
    FROM timed_flights
    WHERE arrives IS NOT NULL
), hub AS (
    SELECT origin_airport_id AS id FROM legs GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
), reached(fl_date, airport_id, minute) AS (
    SELECT fl_date, dest_airport_id, lands FROM legs WHERE origin_airport_id = (FROM hub)
    UNION
    SELECT fl_date, dest_airport_id, lands
    FROM reached JOIN legs USING (fl_date)
    WHERE origin_airport_id = airport_id AND leaves >= minute + 30
)
SELECT fl_date, airport_id, min(minute) AS arrival_minute
FROM reached
WHERE airport_id <> (FROM hub)
GROUP BY fl_date, airport_id
