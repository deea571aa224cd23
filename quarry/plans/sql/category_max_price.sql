-- Highest non-NULL price per category.
SELECT product_category_id, max(product_price) AS max_price FROM shop_products
WHERE product_price IS NOT NULL GROUP BY 1
