-- uses: star_join
SELECT
    account_name, store_name,
    sum(stock_cost_value) AS total_cost,
    count(DISTINCT [store_code]) AS distinct_stores
FROM star_join
GROUP BY ALL
