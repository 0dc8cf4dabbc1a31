SELECT * FROM delivered_pairs
