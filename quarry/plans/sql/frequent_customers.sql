-- Known customers with more than 4 distinct COMPLETE orders.
WITH c AS (SELECT order_customer_id, count(*)::BIGINT AS count
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_status = 'COMPLETE'
           GROUP BY 1 HAVING count(*) > 4)
SELECT k.customer_id, k.customer_fname, c.count
FROM c JOIN (SELECT DISTINCT * FROM shop_customers) k ON c.order_customer_id = k.customer_id
