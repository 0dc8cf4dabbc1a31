-- Flights with their airports' offsets and their scheduled times as UTC minutes.
SELECT
    f.*,
    o.utc_offset_minutes AS origin_offset,
    d.utc_offset_minutes AS dest_offset,
    departs - origin_offset AS starts,
    starts + ((crs_arr_minute - dest_offset - starts) % 1440 + 1440) % 1440 AS ends
FROM $source f
LEFT JOIN airport_codes o ON o.code = f.origin_airport_id
LEFT JOIN airport_codes d ON d.code = f.dest_airport_id
