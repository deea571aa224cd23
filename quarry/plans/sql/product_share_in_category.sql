-- Each product's revenue and share of its category's revenue.
WITH r AS (
  SELECT order_item_product_id AS product_id,
         sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2))::DECIMAL(18,2) AS revenue
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
), j AS (
  SELECT r.product_id, p.product_category_id, r.revenue,
         sum(r.revenue) OVER (PARTITION BY p.product_category_id) AS cat
  FROM r JOIN shop_products p ON r.product_id = p.product_id
)
SELECT product_id, product_category_id, revenue,
       CASE WHEN cat = 0 THEN NULL
            ELSE round(100 * revenue::DECIMAL(38,6) / cat, 2)::DECIMAL(5,2) END AS share_pct
FROM j
