-- Every usable distinct order line with its order, customer and product.
WITH o AS (
  SELECT DISTINCT *, CASE WHEN regexp_matches(order_date[1:10], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                          THEN try_cast(order_date[1:10] AS DATE) END AS day FROM shop_orders
), l AS (SELECT DISTINCT * FROM shop_order_items),
c AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers),
p AS (SELECT DISTINCT product_id, product_category_id FROM shop_products)
SELECT order_item_id, order_id, day AS order_date, (year(day) * 100 + month(day))::INT AS month, order_status,
       customer_id, customer_state, product_id, product_category_id, order_item_quantity AS quantity,
       order_item_subtotal::DOUBLE::DECIMAL(18,2) AS amount
FROM l JOIN o ON order_id = order_item_order_id JOIN c ON customer_id = order_customer_id
  JOIN p ON product_id = order_item_product_id
WHERE day IS NOT NULL
