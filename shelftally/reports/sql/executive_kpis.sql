-- uses: clean_lines
SELECT
    sum(stock_cost_value) AS total_cost,
    total_cost / 1e7 AS total_cost_crore,
    format('{:,.2f} Cr', round_even(total_cost / 1e5, 0) / 100 + 0) AS crore_label,
    sum(stock_qty) AS total_qty,
    count(DISTINCT [product_code]) AS distinct_skus,
    count(DISTINCT [store_code]) AS distinct_stores
FROM clean_lines
