-- Customers ranked at most 5 by revenue in each month, with all their details.
WITH t AS (
  SELECT order_item_order_id, sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2)) AS total
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
), o AS (
  SELECT DISTINCT order_id, order_customer_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
  FROM shop_orders
), c AS (SELECT DISTINCT * FROM shop_customers),
m AS (
  SELECT o.order_customer_id, (year(day) * 100 + month(day))::INTEGER AS month,
         sum(t.total)::DECIMAL(18,2) AS revenue
  FROM t JOIN o ON t.order_item_order_id = o.order_id
  WHERE day IS NOT NULL AND o.order_customer_id IN (SELECT customer_id FROM c)
  GROUP BY 1, 2
), r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS rk FROM m)
SELECT c.*, r.month, r.revenue FROM r JOIN c ON r.order_customer_id = c.customer_id WHERE rk <= 5
