-- COMPLETE or CLOSED orders dated in 2013-08, repeated rows kept.
SELECT order_id, order_date, order_customer_id, order_status FROM shop_orders
WHERE order_status IN ('COMPLETE', 'CLOSED')
  AND regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_cast(substr(order_date, 1, 10) AS DATE) >= DATE '2013-08-01'
  AND try_cast(substr(order_date, 1, 10) AS DATE) < DATE '2013-09-01'
