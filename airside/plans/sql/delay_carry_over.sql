SELECT
    airline_id,
    CASE
        WHEN inbound_delay >= 60 THEN '60_plus'
        WHEN inbound_delay >= 15 THEN '15_59'
        WHEN inbound_delay >= 1 THEN '1_14'
        ELSE 'on_time'
    END AS inbound_band,
    count(*) AS turn_count,
    avg(inbound_delay) AS mean_inbound_delay,
    avg(dep_delay) AS mean_outbound_delay,
    count(*) FILTER (dep_delay >= 15) AS delayed_count
FROM flown_legs
WHERE continues
GROUP BY airline_id, inbound_band
