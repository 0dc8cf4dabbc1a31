-- The flights among the delivered lines.
SELECT
    file_name,
    try_cast(cells[1] AS INT) AS quarter,
    try_cast(cells[2] AS INT) AS month,
    try_cast(cells[3] AS INT) AS day_of_week,
    cells[4] AS fl_date,
    try_cast(cells[5] AS BIGINT) AS airline_id,
    cells[6] AS carrier,
    cells[7] AS tail_num,
    try_cast(cells[8] AS BIGINT) AS fl_num,
    try_cast(cells[9] AS BIGINT) AS origin_airport_id,
    cells[10] AS origin,
    try_cast(cells[11] AS BIGINT) AS dest_airport_id,
    cells[12] AS dest,
    try_cast(cells[13] AS INT) AS crs_dep_time,
    try_cast(cells[14] AS INT) AS dep_time,
    try_cast(cells[15] AS DOUBLE) AS taxi_out,
    try_cast(cells[16] AS INT) AS wheels_off,
    try_cast(cells[17] AS INT) AS wheels_on,
    try_cast(cells[18] AS DOUBLE) AS taxi_in,
    try_cast(cells[19] AS INT) AS crs_arr_time,
    try_cast(cells[20] AS INT) AS arr_time,
    try_cast(cells[21] AS DOUBLE) AS distance
FROM $source
WHERE cells IS NOT NULL AND misfit IS NULL
