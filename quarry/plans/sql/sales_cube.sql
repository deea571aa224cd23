-- Revenue, orders and customers of completed sales at every level of month, state and category.
WITH d AS (
  SELECT o.order_id, c.customer_id, c.customer_state, p.product_category_id,
         CASE WHEN regexp_matches(substr(o.order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(o.order_date, 1, 10) AS DATE) END AS day,
         round(l.order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2) AS amount
  FROM (SELECT DISTINCT * FROM shop_order_items) l
  JOIN (SELECT DISTINCT * FROM shop_orders WHERE order_status IN ('COMPLETE', 'CLOSED')) o ON l.order_item_order_id = o.order_id
  JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c ON o.order_customer_id = c.customer_id
  JOIN (SELECT DISTINCT product_id, product_category_id FROM shop_products) p ON l.order_item_product_id = p.product_id
), m AS (SELECT *, (year(day) * 100 + month(day))::INTEGER AS month FROM d WHERE day IS NOT NULL)
SELECT month, customer_state, product_category_id, sum(amount)::DECIMAL(18,2) AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers
FROM m GROUP BY CUBE (month, customer_state, product_category_id) HAVING count(*) > 0
