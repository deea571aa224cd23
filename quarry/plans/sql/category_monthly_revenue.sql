-- Revenue and distinct orders per month and category, COMPLETE and CLOSED orders.
WITH o AS (
  SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')
), d AS (
  SELECT o.order_id, p.product_category_id,
         CASE WHEN regexp_matches(substr(o.order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(o.order_date, 1, 10) AS DATE) END AS day,
         round(l.order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2) AS amount
  FROM (SELECT DISTINCT * FROM shop_order_items) l
  JOIN o ON l.order_item_order_id = o.order_id
  JOIN shop_products p ON l.order_item_product_id = p.product_id
)
SELECT (year(day) * 100 + month(day))::INTEGER AS month, product_category_id,
       sum(amount)::DECIMAL(18,2) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
