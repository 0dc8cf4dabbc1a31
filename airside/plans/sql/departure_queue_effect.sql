WITH departures AS (
    SELECT row_number() OVER () AS id, origin_airport_id, departs + dep_delay AS off_gate, taxi_out
    FROM timed_flights
    WHERE departs + dep_delay IS NOT NULL AND taxi_out > 0 AND taxi_out <= 300
), queues AS (
    SELECT this.origin_airport_id, this.taxi_out, count(other.id) AS queue_length
    FROM departures this
    LEFT JOIN departures other ON other.origin_airport_id = this.origin_airport_id
        AND other.off_gate < this.off_gate AND other.taxi_out > this.off_gate - other.off_gate
    GROUP BY this.id, this.origin_airport_id, this.taxi_out
)
SELECT origin_airport_id, queue_length, count(*) AS flight_count, avg(taxi_out) AS mean_taxi_out
FROM queues
GROUP BY origin_airport_id, queue_length
