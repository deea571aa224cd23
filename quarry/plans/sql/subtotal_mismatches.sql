-- Lines whose rounded subtotal differs from quantity times the rounded price.
SELECT * FROM shop_order_items
WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
  AND round(order_item_subtotal::DOUBLE, 2)::DECIMAL(18,2)
      <> order_item_quantity::DECIMAL(10,0) * round(order_item_product_price::DOUBLE, 2)::DECIMAL(18,2)
