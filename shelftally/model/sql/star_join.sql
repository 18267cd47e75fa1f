-- uses: merged_lines, dim_store, dim_product
SELECT
    report_month, f.account_name AS fact_account, f.store_code, f.product_code, month_date,
    s.* EXCLUDE (store_code),
    p.* EXCLUDE (product_code),
    stock_qty, stock_cost_value, stock_mrp_value
FROM merged_lines AS f
JOIN dim_store AS s ON s.store_code IS NOT DISTINCT FROM f.store_code
JOIN dim_product AS p ON p.product_code IS NOT DISTINCT FROM f.product_code
