-- Customers per first-order month, and how many order again in each later month.
WITH a AS (
  SELECT DISTINCT order_customer_id,
         (year(day) * 100 + month(day))::INTEGER AS month
  FROM (SELECT order_customer_id,
               CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
        FROM shop_orders)
  WHERE day IS NOT NULL
), f AS (
  SELECT order_customer_id, min(month) AS cohort_month FROM a GROUP BY 1
), s AS (
  SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM f GROUP BY 1
)
SELECT f.cohort_month, a.month,
       ((a.month // 100) * 12 + a.month % 100 - ((f.cohort_month // 100) * 12 + f.cohort_month % 100))::INTEGER AS months_since,
       s.cohort_size, count(*)::BIGINT AS customers
FROM a JOIN f USING (order_customer_id) JOIN s USING (cohort_month)
WHERE a.month > f.cohort_month
GROUP BY f.cohort_month, a.month, s.cohort_size
