-- uses: star_join
SELECT
    (2 - grouping(clean_therapy_area) - grouping(product_name))::INT AS level_no,
    clean_therapy_area, product_name,
    sum(stock_cost_value) AS total_cost,
    sum(stock_qty) AS total_qty,
    count(DISTINCT [product_code]) AS distinct_skus,
    count(DISTINCT [store_code]) AS distinct_stores
FROM star_join
GROUP BY ROLLUP (clean_therapy_area, product_name)
