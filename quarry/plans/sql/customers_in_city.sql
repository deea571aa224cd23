-- Customers of the city Dorsul, repeated rows kept.
SELECT * FROM shop_customers WHERE customer_city = 'Dorsul'
