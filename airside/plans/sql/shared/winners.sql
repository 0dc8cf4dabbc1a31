-- The amendment that counts for each flight.
SELECT *
FROM $source
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY fl_date, airline_id, fl_num, origin_airport_id
    ORDER BY filed_at DESC, amendment_id DESC
) = 1
