-- uses: star_join
SELECT
    month_date, account_name,
    sum(stock_cost_value) AS total_cost,
    sum(stock_mrp_value) AS total_mrp,
    sum(stock_qty) AS total_qty,
    total_cost / 1e7 AS total_cost_crore,
    count(DISTINCT [product_code]) AS distinct_skus,
    count(DISTINCT [store_code]) AS distinct_stores,
    total_cost / distinct_stores AS avg_value_per_store
FROM star_join
WHERE month_date IS NOT NULL
GROUP BY month_date, account_name
