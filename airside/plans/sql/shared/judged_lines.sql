-- Lines with the first column whose cell does not fit its type.
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(cells[1], '-?[0-9]+')
            OR cells[1] > '' AND try_cast(cells[1] AS INT) IS NULL THEN 'quarter'
        WHEN NOT regexp_full_match(cells[2], '-?[0-9]+')
            OR cells[2] > '' AND try_cast(cells[2] AS INT) IS NULL THEN 'month'
        WHEN NOT regexp_full_match(cells[3], '-?[0-9]+')
            OR cells[3] > '' AND try_cast(cells[3] AS INT) IS NULL THEN 'day_of_week'
        WHEN NOT regexp_full_match(cells[5], '-?[0-9]+')
            OR cells[5] > '' AND try_cast(cells[5] AS BIGINT) IS NULL THEN 'airline_id'
        WHEN NOT regexp_full_match(cells[8], '-?[0-9]+')
            OR cells[8] > '' AND try_cast(cells[8] AS BIGINT) IS NULL THEN 'fl_num'
        WHEN NOT regexp_full_match(cells[9], '-?[0-9]+')
            OR cells[9] > '' AND try_cast(cells[9] AS BIGINT) IS NULL THEN 'origin_airport_id'
        WHEN NOT regexp_full_match(cells[11], '-?[0-9]+')
            OR cells[11] > '' AND try_cast(cells[11] AS BIGINT) IS NULL THEN 'dest_airport_id'
        WHEN NOT regexp_full_match(cells[13], '-?[0-9]+')
            OR cells[13] > '' AND try_cast(cells[13] AS INT) IS NULL THEN 'crs_dep_time'
        WHEN NOT regexp_full_match(cells[14], '-?[0-9]+')
            OR cells[14] > '' AND try_cast(cells[14] AS INT) IS NULL THEN 'dep_time'
        WHEN NOT regexp_full_match(cells[15], '-?[0-9]+(\.[0-9]+)?') THEN 'taxi_out'
        WHEN NOT regexp_full_match(cells[16], '-?[0-9]+')
            OR cells[16] > '' AND try_cast(cells[16] AS INT) IS NULL THEN 'wheels_off'
        WHEN NOT regexp_full_match(cells[17], '-?[0-9]+')
            OR cells[17] > '' AND try_cast(cells[17] AS INT) IS NULL THEN 'wheels_on'
        WHEN NOT regexp_full_match(cells[18], '-?[0-9]+(\.[0-9]+)?') THEN 'taxi_in'
        WHEN NOT regexp_full_match(cells[19], '-?[0-9]+')
            OR cells[19] > '' AND try_cast(cells[19] AS INT) IS NULL THEN 'crs_arr_time'
        WHEN NOT regexp_full_match(cells[20], '-?[0-9]+')
            OR cells[20] > '' AND try_cast(cells[20] AS INT) IS NULL THEN 'arr_time'
        WHEN NOT regexp_full_match(cells[21], '-?[0-9]+(\.[0-9]+)?') THEN 'distance'
    END AS misfit
FROM $source
