-- Departures, arrivals, cancellations and mean departure delay per airport and date.
WITH s AS (
  SELECT origin AS airport, date, departure_delay AS delay, true AS leaves FROM flights
  UNION ALL SELECT destination, date, departure_delay, false FROM flights
)
SELECT airport, date, count(*) FILTER (leaves AND delay IS NOT NULL) AS departures,
       count(*) FILTER (NOT leaves AND delay IS NOT NULL) AS arrivals,
       count(*) FILTER (leaves AND delay IS NULL) AS cancelled, avg(delay) FILTER (leaves) AS avg_departure_delay
FROM s GROUP BY 1, 2
