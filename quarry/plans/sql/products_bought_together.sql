-- Pairs of products held by the same orders: how many, their shares of either's orders, and the lift over chance.
WITH h AS (
  SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM shop_order_items WHERE order_item_order_id IS NOT NULL
), n AS (SELECT p, count(*)::DOUBLE AS orders FROM h WHERE p IS NOT NULL GROUP BY 1),
t AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
  FROM h a JOIN h b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, orders_together / x.orders AS a_with_b, orders_together / y.orders AS b_with_a,
       orders_together::DOUBLE * (SELECT count(DISTINCT o) FROM h) / (x.orders * y.orders) AS lift
FROM t JOIN n x ON x.p = product_a JOIN n y ON y.p = product_b
