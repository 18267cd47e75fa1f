-- The clean lines at the fact's grain, still with label and account.
-- uses: clean_lines
SELECT
    report_month, account_name, store_code, product_code, month_date,
    sum(stock_qty) AS stock_qty,
    sum(stock_cost_value) AS stock_cost_value,
    sum(stock_mrp_value) AS stock_mrp_value,
    sum(stock_cost_value) / nullif(sum(stock_qty), 0) AS unit_cost
FROM clean_lines
GROUP BY ALL
