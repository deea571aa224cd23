-- Price rank, two-row maximum and gap to the top price per category.
WITH p AS (SELECT product_id, product_category_id, product_name,
                  round(product_price::DOUBLE, 2)::DECIMAL(18,2) AS price
           FROM shop_products WHERE product_price IS NOT NULL)
SELECT product_id, product_category_id, product_name, price,
  rank() OVER (PARTITION BY product_category_id ORDER BY price DESC)::INTEGER AS price_rank,
  greatest(price, coalesce(lag(price) OVER w, price)) AS two_row_max,
  (max(price) OVER (PARTITION BY product_category_id) - price)::DECIMAL(18,2) AS gap_to_max
FROM p
WINDOW w AS (PARTITION BY product_category_id ORDER BY price DESC, product_id ASC)
