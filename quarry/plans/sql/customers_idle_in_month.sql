-- Distinct customers with no order dated in 2014-03.
SELECT customer_fname || ':' || customer_lname AS name, customer_city || ':' || customer_state AS place
FROM (SELECT DISTINCT * FROM shop_customers) c
WHERE NOT EXISTS (
  SELECT 1 FROM shop_orders o
  WHERE o.order_customer_id = c.customer_id
    AND regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_cast(substr(order_date, 1, 10) AS DATE) >= DATE '2014-03-01'
    AND try_cast(substr(order_date, 1, 10) AS DATE) < DATE '2014-04-01')
