-- Per scheduled departure hour (NULL for text that is not HHmm): flights, cancellations, mean delay.
SELECT CASE WHEN regexp_full_match(departure, '([01][0-9]|2[0-3])[0-5][0-9]')
            THEN substr(departure, 1, 2)::INTEGER END AS hour,
       count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE departure_delay IS NULL)::BIGINT AS cancelled,
       avg(departure_delay) AS avg_departure_delay
FROM flights
GROUP BY 1
