SELECT
    src_row, report_month, account_name, store_code, product_code, stock_qty, stock_cost_value,
    stock_cost_value::DOUBLE / stock_qty::DOUBLE AS unit_cost,
    (sum(stock_cost_value) OVER others)::DOUBLE / (sum(stock_qty) OVER others)::DOUBLE
        AS usual_unit_cost,
    stock_cost_value - stock_qty * usual_unit_cost AS excess_value,
    count(*) OVER others AS other_lines
FROM stock_history
WHERE stock_qty > 0 AND stock_cost_value > 0 AND product_code IS NOT NULL
WINDOW others AS (
    PARTITION BY account_name, product_code
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY unit_cost > usual_unit_cost * 5
