-- Each distinct line beside its order's total.
WITH l AS (SELECT DISTINCT * FROM shop_order_items)
SELECT l.*, sum(round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2))
              OVER (PARTITION BY order_item_order_id)::DECIMAL(18,2) AS order_revenue
FROM l
