-- Orders with the date as UTC epoch seconds, moved last.
SELECT order_id, order_customer_id, order_status,
       epoch(try_cast(order_date AS TIMESTAMP))::BIGINT AS order_date
FROM shop_orders
