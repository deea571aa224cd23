-- Products priced above 100.
SELECT * FROM shop_products WHERE product_price > 100
