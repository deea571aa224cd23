-- Lines fname<TAB>lname:city of customers whose first name contains Rich.
SELECT customer_fname || chr(9) || customer_lname || ':' || customer_city AS line
FROM shop_customers WHERE contains(customer_fname, 'Rich')
