-- uses: star_join, dim_store, stock_months
SELECT
    m.month_date, account_name, state,
    count(*) AS store_universe,
    count(k.month_date) AS stores_with_inventory,
    count(k.month_date) / count(*) AS store_coverage_pct
FROM (
    SELECT *, unnest((SELECT list(month_date) FROM stock_months)) AS month_date FROM dim_store
) AS m
LEFT JOIN (SELECT DISTINCT month_date, store_code FROM star_join WHERE stock_qty > 0) AS k
    ON k.month_date = m.month_date AND k.store_code IS NOT DISTINCT FROM m.store_code
GROUP BY ALL
