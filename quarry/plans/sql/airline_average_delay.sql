-- Mean departure delay per airline known to both tables.
SELECT f.airline, a.description AS name, avg(f.departure_delay) AS departure_delay
FROM flights f JOIN airlines a ON f.airline = a.code GROUP BY 1, 2
