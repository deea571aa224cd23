-- Every order's id and status, repeated rows kept.
SELECT order_id, order_status FROM shop_orders
