-- The orders table copied unchanged.
SELECT * FROM shop_orders
