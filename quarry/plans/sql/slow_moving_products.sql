-- Every product with the units, revenue and last date of its sales, and the days since.
WITH o AS (
  SELECT DISTINCT order_id, CASE WHEN regexp_matches(order_date[1:10], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                 THEN try_cast(order_date[1:10] AS DATE) END AS day FROM shop_orders
), l AS (SELECT DISTINCT * FROM shop_order_items),
s AS (
  SELECT order_item_product_id AS product_id, sum(order_item_quantity) AS units,
         sum(order_item_subtotal::DOUBLE::DECIMAL(18,2)) AS revenue, max(day) AS last_sold
  FROM l JOIN o ON o.order_id = l.order_item_order_id GROUP BY 1
), p AS (SELECT DISTINCT product_id, product_name FROM shop_products)
SELECT p.product_id, product_name, coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, last_sold,
       date_diff('day', last_sold, (SELECT max(day) FROM o)) AS idle_days
FROM p LEFT JOIN s USING (product_id)
ORDER BY last_sold NULLS FIRST
