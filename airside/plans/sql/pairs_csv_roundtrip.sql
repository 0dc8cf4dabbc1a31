SELECT * FROM flight_pairs
