WITH judged AS (
    SELECT file_name, CASE
        WHEN dep_time IS NULL THEN 'cancelled'
        WHEN arr_time IS NULL THEN 'diverted'
        WHEN arr_delay IS NULL THEN 'unreadable'
        WHEN arr_delay >= 60 THEN '60_plus'
        WHEN arr_delay >= 15 THEN '15_59'
        WHEN arr_delay >= 1 THEN '1_14'
        ELSE 'on_time'
    END AS found
    FROM (FROM timed_delivered UNION ALL BY NAME FROM timed_flights)
), shares AS (
    SELECT file_name, outcome, count(*) AS flight_count,
        ((count(*) FILTER (found = outcome))::DOUBLE + 0.5) / (count(*) + 3.5) AS share
    FROM judged, unnest(
        ['cancelled', 'diverted', 'unreadable', 'on_time', '1_14', '15_59', '60_plus']
    ) outcomes(outcome)
    GROUP BY file_name, outcome
), terms AS (
    SELECT file.*, past.share AS past_share,
        (file.share - past.share) * ln(file.share / past.share) AS term
    FROM shares file JOIN shares past ON past.outcome = file.outcome
    WHERE file.file_name IS NOT NULL AND past.file_name IS NULL
)
SELECT file_name, flight_count, sum(term) OVER (PARTITION BY file_name) AS drift,
    outcome AS most_changed, share AS file_share, past_share AS history_share
FROM terms
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY term DESC, outcome DESC) = 1
