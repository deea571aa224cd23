-- Per known airline: departed flights, on-time departures and their percentage.
SELECT f.airline, a.description AS name, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE f.departure_delay <= 0)::BIGINT AS on_time,
       round(100 * (count(*) FILTER (WHERE f.departure_delay <= 0))::DECIMAL(38,6) / count(*), 2)::DECIMAL(5,2) AS on_time_pct
FROM flights f JOIN airlines a ON f.airline = a.code
WHERE f.departure_delay IS NOT NULL
GROUP BY 1, 2
