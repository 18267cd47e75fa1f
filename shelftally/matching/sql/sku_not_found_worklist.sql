-- uses: sku_lines
SELECT
    account_name, product_code,
    if(is_listed, 'NO_SKU', 'NOT_LISTED') AS reason,
    first(product_name ORDER BY src_row) AS product_name,
    count(*) AS row_count,
    count(DISTINCT [store_code]) AS distinct_stores,
    sum(stock_cost_value) AS total_cost
FROM sku_lines
WHERE sku_no = 'SKU Not Found'
GROUP BY ALL
