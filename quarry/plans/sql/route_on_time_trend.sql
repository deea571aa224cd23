-- Per route and month: departed flights, on-time share and the previous month's share.
WITH m AS (
  SELECT origin, destination, (year(date) * 100 + month(date))::INTEGER AS month,
         count(*)::BIGINT AS flights,
         count(*) FILTER (WHERE departure_delay <= 0)::BIGINT AS on_time
  FROM flights WHERE departure_delay IS NOT NULL GROUP BY 1, 2, 3
), p AS (
  SELECT *, round(100 * on_time::DECIMAL(38,6) / flights, 2)::DECIMAL(5,2) AS on_time_pct FROM m
)
SELECT a.origin, a.destination, a.month, a.flights, a.on_time, a.on_time_pct,
       b.on_time_pct AS previous_pct, (a.on_time_pct - b.on_time_pct)::DECIMAL(6,2) AS change
FROM p a LEFT JOIN p b
  ON a.origin = b.origin AND a.destination = b.destination
 AND (b.month // 100) * 12 + b.month % 100 = (a.month // 100) * 12 + a.month % 100 - 1
