-- Orders dated on the first day of a month, repeated rows kept.
SELECT order_id, order_date, order_customer_id, order_status FROM shop_orders
WHERE regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND day(try_cast(substr(order_date, 1, 10) AS DATE)) = 1
