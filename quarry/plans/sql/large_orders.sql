-- Orders whose distinct lines total more than 200, with customer names and city.
WITH t AS (
  SELECT order_item_order_id, sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2))::DECIMAL(18,2) AS total
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1 HAVING total > 200
)
SELECT c.customer_fname AS fname, c.customer_lname AS lname, c.customer_city AS city, t.total AS price
FROM t JOIN (SELECT DISTINCT order_id, order_customer_id FROM shop_orders) o ON t.order_item_order_id = o.order_id
JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.order_customer_id = c.customer_id
