-- uses: star_join, value_by_geography
WITH place AS (
    SELECT state, city
    FROM value_by_geography
    WHERE state IS NOT NULL AND city IS NOT NULL
    ORDER BY coalesce(total_cost, 0) DESC, state, city
    LIMIT 1
)
SELECT
    store_code, store_name, account_name, state, city,
    sum(stock_cost_value) AS total_cost,
    sum(stock_mrp_value) AS total_mrp,
    sum(stock_qty) AS total_qty,
    count(DISTINCT [product_code]) AS distinct_skus
FROM star_join
JOIN place USING (state, city)
GROUP BY ALL
