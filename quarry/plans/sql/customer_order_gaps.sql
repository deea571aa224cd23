-- Previous order date of the same customer and the days since it.
WITH o AS (
  SELECT DISTINCT order_id, order_customer_id,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS order_date
  FROM shop_orders
), g AS (
  SELECT *, lag(order_date) OVER (PARTITION BY order_customer_id
                                  ORDER BY order_date NULLS FIRST, order_id) AS previous_order_date
  FROM o
)
SELECT order_id, order_customer_id, order_date, previous_order_date,
       (order_date - previous_order_date)::INTEGER AS gap_days
FROM g
