-- Every order row, unchanged.
SELECT * FROM shop_orders
