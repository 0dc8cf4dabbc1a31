WITH spellings AS (
    SELECT airline_id, tail_num, count(*) AS flight_count,
        upper(regexp_extract(tail_num, '^ *([A-Za-z0-9-]*)', 1)) AS stem
    FROM flights
    GROUP BY airline_id, tail_num
    HAVING length(stem) BETWEEN 1 AND 10
), stems AS (
    SELECT airline_id, stem, sum(flight_count) AS flown, bool_or(tail_num = stem) AS well_formed
    FROM spellings
    GROUP BY ALL
), fleet AS (
    SELECT airline_id, stem AS registration, flown
    FROM stems this
    WHERE well_formed AND NOT EXISTS (
        FROM stems longer
        WHERE longer.airline_id = this.airline_id AND longer.well_formed
            AND longer.flown >= 20 * this.flown
            AND (starts_with(longer.stem, this.stem) OR ends_with(longer.stem, this.stem))
    )
), meanings AS (
    SELECT airline_id, registration AS stem, registration FROM fleet
    UNION ALL
    SELECT airline_id, stem, min(registration)
    FROM stems JOIN fleet USING (airline_id)
    WHERE starts_with(registration, stem) OR ends_with(registration, stem)
    GROUP BY airline_id, stem
    HAVING count(*) = 1 AND min(fleet.flown) >= 20 * min(stems.flown)
)
SELECT
    airline_id,
    tail_num,
    registration AS repaired_tail_num,
    CASE
        WHEN stem <> registration THEN 'cut'
        WHEN upper(tail_num) = stem THEN 'case'
        WHEN upper(trim(tail_num, ' ')) = stem THEN 'blank'
        ELSE 'remark'
    END AS damage,
    flight_count
FROM spellings JOIN meanings USING (airline_id, stem)
WHERE registration <> tail_num
