-- uses: star_join, dim_store, account_monthly_movement, l3m_by_account, store_product_movement
WITH cells AS (
    SELECT
        month_date, account_name,
        sum(stock_cost_value) AS cost,
        count(DISTINCT [store_code]) FILTER (stock_qty > 0) AS stocked
    FROM star_join
    GROUP BY ALL
), dead AS (
    SELECT month_date, account_name, sum(total_cost) AS dead_cost
    FROM store_product_movement AS m
    JOIN dim_store AS s ON s.store_code IS NOT DISTINCT FROM m.store_code
    WHERE dead_stock_flag = 'Dead'
    GROUP BY ALL
)
SELECT
    month_date, account_name, cost AS total_cost,
    cost / nullif(sum(cost) OVER (PARTITION BY month_date), 0) AS value_pct_of_total,
    mom_delta_pct, current_vs_l3m_pct,
    stocked / universe AS store_coverage_pct,
    coalesce(dead_cost, 0) AS dead_cost
FROM cells
JOIN account_monthly_movement USING (month_date, account_name)
JOIN l3m_by_account USING (month_date, account_name)
JOIN (SELECT account_name, count(*) AS universe FROM dim_store GROUP BY ALL) USING (account_name)
LEFT JOIN dead USING (month_date, account_name)
