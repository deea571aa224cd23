-- Order rows whose id appears on no line.
SELECT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items l WHERE l.order_item_order_id = o.order_id)
