-- Customer ids, first names cut to three characters, last names.
SELECT customer_id, substr(customer_fname, 1, 3) AS customer_fname, customer_lname FROM shop_customers
