-- Per city, distinct customers with an order above 100 whose status lacks PENDING.
WITH t AS (
  SELECT order_item_order_id, sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2)) AS total
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1 HAVING total > 100
), s AS (
  SELECT DISTINCT o.order_customer_id FROM t
  JOIN (SELECT DISTINCT * FROM shop_orders) o ON t.order_item_order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND NOT contains(o.order_status, 'PENDING')
)
SELECT c.customer_city, count(*)::BIGINT AS customers
FROM s JOIN (SELECT DISTINCT customer_id, customer_city FROM shop_customers) c
  ON s.order_customer_id = c.customer_id
GROUP BY 1
