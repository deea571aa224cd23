-- The first four customer fields joined by pipes, NULL as an empty field.
SELECT concat_ws('|', customer_id::VARCHAR, coalesce(customer_fname, ''),
                 coalesce(customer_lname, ''), coalesce(customer_email, '')) AS line
FROM shop_customers
