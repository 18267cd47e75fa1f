-- uses: recent_stock, dim_store
WITH levels (hierarchy, level_no) AS (
    SELECT 'geography', unnest([0, 1, 2, 3]) UNION ALL SELECT 'therapy', unnest([0, 1, 2])
),
cells AS (
    SELECT
        hierarchy, level_no, month_date,
        if(hierarchy = 'therapy', [clean_therapy_area, product_name], [state, city, store_name])
            [:level_no] AS path,
        sum(stock_cost_value) FILTER (age = 0) AS total_cost,
        sum(stock_qty) FILTER (age = 0) AS total_qty,
        sum(stock_cost_value) FILTER (age = 1) AS prior_month_value,
        sum(stock_qty) FILTER (age = 1) AS prior_month_qty,
        sum(stock_cost_value) FILTER (age > 0) AS earlier,
        count(DISTINCT age) FILTER (age > 0 AND stock_cost_value IS NOT NULL) AS months,
        count(DISTINCT [store_code]) FILTER (age = 0 AND stock_qty > 0) AS stores_with_inventory
    FROM recent_stock, levels
    GROUP BY ALL
)
SELECT
    hierarchy, level_no, path[1] AS member_1, path[2] AS member_2, path[3] AS member_3, month_date,
    total_cost, total_qty, prior_month_value, prior_month_qty,
    coalesce(total_cost, 0) - coalesce(prior_month_value, 0) AS mom_delta_value,
    mom_delta_value / nullif(prior_month_value, 0) AS mom_delta_pct,
    if(prior_month_value IS NOT NULL AND coalesce(total_qty, 0) = prior_month_qty, 'Dead', 'Moving')
        AS dead_stock_flag,
    earlier / months AS l3m_avg_value,
    (coalesce(total_cost, 0) * months - earlier) / nullif(earlier, 0) AS current_vs_l3m_pct,
    stores_with_inventory, store_universe,
    stores_with_inventory / store_universe AS store_coverage_pct
FROM cells, LATERAL (
    SELECT count(*) AS store_universe FROM dim_store
    WHERE hierarchy = 'therapy' OR [state, city, store_name][:level_no] IS NOT DISTINCT FROM path
)
