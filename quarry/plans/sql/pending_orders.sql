-- Orders whose status contains PENDING, repeated rows kept.
SELECT * FROM shop_orders WHERE contains(order_status, 'PENDING')
