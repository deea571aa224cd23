-- Distinct COMPLETE orders of 2013 per known customer, with names and state.
WITH o AS (
  SELECT order_customer_id, count(*)::BIGINT AS orders_count
  FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_status = 'COMPLETE'
    AND regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND year(try_cast(substr(order_date, 1, 10) AS DATE)) = 2013
  GROUP BY 1
)
SELECT c.customer_fname, c.customer_lname, c.customer_state, o.orders_count
FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.order_customer_id = c.customer_id
