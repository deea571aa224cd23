-- Dated orders per month by the number of distinct products on their lines.
WITH s AS (
  SELECT order_item_order_id, count(DISTINCT order_item_product_id)::INTEGER AS basket_size
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
), o AS (
  SELECT DISTINCT order_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
  FROM shop_orders
)
SELECT (year(day) * 100 + month(day))::INTEGER AS month, s.basket_size, count(*)::BIGINT AS orders
FROM s JOIN o ON s.order_item_order_id = o.order_id
WHERE day IS NOT NULL GROUP BY 1, 2
