-- Distinct lines of COMPLETE or CLOSED orders with the order id and status.
WITH o AS (SELECT DISTINCT order_id, order_status FROM shop_orders
           WHERE order_status IN ('COMPLETE', 'CLOSED'))
SELECT l.*, o.order_id, o.order_status
FROM (SELECT DISTINCT * FROM shop_order_items) l JOIN o ON l.order_item_order_id = o.order_id
