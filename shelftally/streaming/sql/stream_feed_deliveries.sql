-- uses: current_lines
SELECT
    account_name, report_month, store_code, received_at,
    count(*) AS row_count,
    sum(stock_qty) AS stock_qty,
    sum(stock_cost_value) AS stock_cost_value,
    sum(stock_mrp_value) AS stock_mrp_value
FROM current_lines
GROUP BY ALL
