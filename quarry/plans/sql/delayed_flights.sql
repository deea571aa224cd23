-- Flights of 2014 that left late.
SELECT date, airline, flight_number, departure_delay FROM flights
WHERE year(date) = 2014 AND departure_delay > 0
