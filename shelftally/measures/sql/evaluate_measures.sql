-- The default request.
-- uses: recent_stock, dim_store
WITH cells AS (
    SELECT
        month_date, account_name, clean_therapy_area,
        sum(stock_cost_value) FILTER (age = 0) AS total_cost,
        count(DISTINCT [product_code]) FILTER (age = 0) AS distinct_skus,
        count(DISTINCT [store_code]) FILTER (age = 0) AS distinct_stores,
        count(DISTINCT [store_code]) FILTER (age = 0 AND stock_qty > 0) AS stocked,
        nullif(sum(stock_cost_value) FILTER (age = 1), 0) AS prior_value,
        nullif(sum(stock_cost_value) FILTER (age > 0), 0) AS earlier,
        count(DISTINCT age) FILTER (age > 0 AND stock_cost_value IS NOT NULL) AS months
    FROM recent_stock
    GROUP BY ALL
)
SELECT
    month_date, account_name, clean_therapy_area, total_cost, distinct_skus, distinct_stores,
    total_cost / nullif(sum(total_cost) OVER (PARTITION BY month_date), 0) AS value_pct_of_total,
    (coalesce(total_cost, 0) - prior_value) / prior_value AS mom_delta_pct,
    (coalesce(total_cost, 0) * months - earlier) / earlier AS current_vs_l3m_pct,
    stocked / universe AS store_coverage_pct
FROM cells
JOIN (SELECT account_name, count(*) AS universe FROM dim_store GROUP BY ALL) USING (account_name)
