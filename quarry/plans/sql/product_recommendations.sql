-- The five products that best match what each customer has ordered, by cosine likeness of their customers.
WITH h AS (
  SELECT DISTINCT o.order_customer_id AS c, l.order_item_product_id AS p
  FROM shop_order_items l JOIN shop_orders o ON l.order_item_order_id = o.order_id
), n AS (SELECT p, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT x.p, y.p AS q, count(*) AS n FROM h x JOIN h y ON x.c = y.c AND x.p <> y.p GROUP BY 1, 2),
a AS (SELECT b.p, b.q, b.n / sqrt(np.n::DOUBLE * nq.n) AS alike FROM b JOIN n np ON np.p = b.p JOIN n nq ON nq.p = b.q),
s AS (SELECT h.c, a.q, sum(a.alike) AS score FROM h JOIN a ON h.p = a.p GROUP BY 1, 2),
r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.c ORDER BY round(score, 6) DESC, q) AS position
  FROM s ANTI JOIN h ON s.c = h.c AND s.q = h.p
)
SELECT c AS customer_id, position::INTEGER AS position, q AS product_id, score FROM r WHERE position <= 5
