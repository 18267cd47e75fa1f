-- uses: star_join, dim_store
SELECT
    month_date, account_name, product_code,
    count(DISTINCT [store_code]) FILTER (stock_qty > 0) AS stores_with_inventory,
    count(DISTINCT [store_code]) - stores_with_inventory AS stores_at_zero,
    store_universe,
    stores_with_inventory / store_universe AS store_coverage_pct
FROM star_join
JOIN (SELECT account_name, count(*) AS store_universe FROM dim_store GROUP BY ALL)
    USING (account_name)
WHERE month_date IS NOT NULL
GROUP BY month_date, account_name, product_code, store_universe
