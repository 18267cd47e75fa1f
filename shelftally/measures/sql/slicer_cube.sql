-- uses: star_join
SELECT
    grouping(month_date, account_name, state, clean_therapy_area)::INT AS rolled_up,
    month_date, account_name, state, clean_therapy_area,
    sum(stock_cost_value) AS total_cost,
    sum(stock_mrp_value) AS total_mrp,
    sum(stock_qty) AS total_qty,
    count(DISTINCT [product_code]) AS distinct_skus,
    count(DISTINCT [store_code]) AS distinct_stores
FROM star_join
GROUP BY CUBE (month_date, account_name, state, clean_therapy_area)
HAVING count(*) > 0
