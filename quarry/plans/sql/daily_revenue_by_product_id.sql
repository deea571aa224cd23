-- Revenue per order date and product id over all orders.
WITH o AS (
  SELECT DISTINCT order_id, order_date FROM shop_orders
), l AS (
  SELECT DISTINCT * FROM shop_order_items
), d AS (
  SELECT l.order_item_product_id AS product_id,
         CASE WHEN regexp_matches(substr(o.order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(o.order_date, 1, 10) AS DATE) END AS order_date,
         round(l.order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2) AS amount
  FROM l JOIN o ON l.order_item_order_id = o.order_id
)
SELECT order_date, product_id, sum(amount)::DECIMAL(18,2) AS revenue
FROM d WHERE order_date IS NOT NULL
GROUP BY order_date, product_id
