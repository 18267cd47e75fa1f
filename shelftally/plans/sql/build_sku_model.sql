-- uses: sku_lines
SELECT
    report_month, account_name, store_code, sku_no, month_date,
    sum(stock_qty) AS stock_qty,
    sum(stock_cost_value) AS stock_cost_value,
    sum(stock_mrp_value) AS stock_mrp_value,
    sum(stock_cost_value) / nullif(sum(stock_qty), 0) AS unit_cost
FROM sku_lines
GROUP BY ALL
