-- Distinct orders per status, NULL being one group.
SELECT order_status, count(*)::BIGINT AS status_count
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status
