-- CSV cannot tell empty text from null.
SELECT * REPLACE (
    nullif(fl_date, '') AS fl_date,
    nullif(carrier, '') AS carrier,
    nullif(tail_num, '') AS tail_num,
    nullif(origin, '') AS origin,
    nullif(dest, '') AS dest
)
FROM $source
