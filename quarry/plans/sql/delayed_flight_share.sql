-- Late departures of 2014 as a percentage of all flights.
SELECT 100.0 * count(*) FILTER (WHERE year(date) = 2014 AND departure_delay > 0) / count(*) AS percent
FROM flights
