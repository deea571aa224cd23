-- Distinct customers with no order at all.
SELECT customer_lname, customer_fname FROM (SELECT DISTINCT * FROM shop_customers) c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_customer_id = c.customer_id)
