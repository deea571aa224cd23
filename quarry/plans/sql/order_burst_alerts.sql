-- Dates on which a customer had placed five orders or more within seven days.
WITH o AS (
  SELECT DISTINCT order_id, order_customer_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS order_date
  FROM shop_orders
), d AS (SELECT order_customer_id, order_date, count(*) AS n FROM o WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT a.order_customer_id, a.order_date, sum(b.n)::BIGINT AS orders_in_week
FROM d a JOIN d b ON a.order_customer_id = b.order_customer_id AND b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY ALL HAVING sum(b.n) >= 5
