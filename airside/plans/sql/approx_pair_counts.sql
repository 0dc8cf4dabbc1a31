SELECT airline_id, flight_count, coalesce(pair_count, 0) AS pair_estimate
FROM (SELECT airline_id, count(*) AS flight_count FROM flights GROUP BY airline_id)
LEFT JOIN (SELECT airline_id, count(*) AS pair_count FROM flight_pairs GROUP BY airline_id)
    USING (airline_id)
