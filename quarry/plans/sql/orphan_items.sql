-- Line rows whose order does not exist.
SELECT * FROM shop_order_items l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_item_order_id)
