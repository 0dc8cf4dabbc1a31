WITH changes AS (
    SELECT *, row_number() OVER filed AS change_no,
        lead(filed_at) OVER filed AS valid_to, lead(change_type) OVER filed AS ended_by
    FROM (SELECT DISTINCT * FROM flight_amendments WHERE change_type IN ('upsert', 'delete'))
    WINDOW filed AS (
        PARTITION BY fl_date, airline_id, fl_num, origin_airport_id ORDER BY filed_at, amendment_id
    )
)
SELECT flights.*, NULL::BIGINT AS amendment_id, NULL::TIMESTAMPTZ AS valid_from,
    filed_at AS valid_to, change_type AS ended_by
FROM flights
LEFT JOIN (FROM changes WHERE change_no = 1) USING (fl_date, airline_id, fl_num, origin_airport_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_no, change_type, filed_at), filed_at AS valid_from
FROM changes
WHERE change_type = 'upsert'
