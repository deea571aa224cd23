-- The ten known products with the highest revenue over all distinct lines.
SELECT order_item_product_id AS product_id,
       sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2))::DECIMAL(18,2) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items)
WHERE order_item_product_id IN (SELECT product_id FROM shop_products)
GROUP BY 1 ORDER BY revenue DESC, product_id ASC LIMIT 10
