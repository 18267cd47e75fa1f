-- uses: store_product_movement
SELECT month_date, store_code, product_code, total_qty, total_cost, prior_month_qty
FROM store_product_movement
WHERE dead_stock_flag = 'Dead'
