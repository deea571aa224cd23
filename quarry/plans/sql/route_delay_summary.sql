-- Flights, cancellations, mean delays and distance per route.
SELECT origin, destination, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE departure_delay IS NULL)::BIGINT AS cancelled,
       avg(departure_delay) AS avg_departure_delay, avg(arrival_delay) AS avg_arrival_delay,
       sum(distance)::DOUBLE AS total_distance
FROM flights GROUP BY 1, 2
