-- Distinct PENDING_PAYMENT orders per day of 2014-03.
WITH o AS (
  SELECT DISTINCT order_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
  FROM shop_orders WHERE order_status = 'PENDING_PAYMENT'
)
SELECT day AS order_date, count(*)::BIGINT AS pending_orders FROM o
WHERE day >= DATE '2014-03-01' AND day < DATE '2014-04-01' GROUP BY 1
