-- uses: star_join
SELECT
    (3 - grouping(state) - grouping(city) - grouping(store_name))::INT AS level_no,
    state, city, store_name,
    sum(stock_cost_value) AS total_cost,
    sum(stock_qty) AS total_qty,
    count(DISTINCT [product_code]) AS distinct_skus,
    count(DISTINCT [store_code]) AS distinct_stores
FROM star_join
GROUP BY ROLLUP (state, city, store_name)
