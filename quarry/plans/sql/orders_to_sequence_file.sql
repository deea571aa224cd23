-- Order id keys and pipe-joined order fields, repeated rows kept.
SELECT order_id AS key,
       concat_ws('|', order_id::VARCHAR, order_date, order_customer_id::VARCHAR,
                 coalesce(order_status, '')) AS value
FROM shop_orders
