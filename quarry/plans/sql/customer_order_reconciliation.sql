-- Full outer match of distinct customers and distinct orders.
SELECT c.customer_id, o.order_id, o.order_customer_id
FROM (SELECT DISTINCT customer_id FROM shop_customers) c
FULL OUTER JOIN (SELECT DISTINCT order_id, order_customer_id FROM shop_orders) o
  ON c.customer_id = o.order_customer_id
