SELECT
    src_row,
    nullif(COLUMNS('month|name|code|state|city|category'), ''),
    stock_qty, stock_cost_value, stock_mrp_value
FROM stock_history
