SELECT * FROM exported_flights
