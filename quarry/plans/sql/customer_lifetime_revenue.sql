-- Completed-order count, revenue, first and last dates and revenue rank per customer.
WITH o AS (
  SELECT DISTINCT order_id, order_customer_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
  FROM shop_orders
  WHERE order_status IN ('COMPLETE', 'CLOSED')
    AND order_customer_id IN (SELECT customer_id FROM shop_customers)
), t AS (
  SELECT order_item_order_id, sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2)) AS total
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
), c AS (
  SELECT o.order_customer_id AS customer_id, count(*)::BIGINT AS orders,
         coalesce(sum(t.total), 0)::DECIMAL(18,2) AS revenue,
         min(day) AS first_order_date, max(day) AS last_order_date
  FROM o LEFT JOIN t ON o.order_id = t.order_item_order_id GROUP BY 1
)
SELECT *, (rank() OVER (ORDER BY revenue DESC))::INTEGER AS revenue_rank FROM c
