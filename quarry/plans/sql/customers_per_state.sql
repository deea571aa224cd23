-- Distinct customers per state whose first name starts with M.
SELECT customer_state, count(DISTINCT customer_id)::BIGINT AS total_no_cust
FROM shop_customers WHERE starts_with(customer_fname, 'M') GROUP BY 1
