-- uses: executive_kpis, value_by_account_and_state, movement_by_month, chain_therapy_matrix
-- uses: top_products, store_value_by_chain, movement_by_therapy, gainers_decliners
-- uses: dead_stock_list, geography_rollup, data_quality_summary, unmapped_categories
WITH datasets (dataset, page, controls) AS (
    SELECT 'executive_kpis', 'executive', list(total_cost) FROM executive_kpis
    UNION ALL
    SELECT 'value_by_account_and_state', 'executive', list(total_cost)
    FROM value_by_account_and_state
    UNION ALL SELECT 'movement_by_month', 'executive', list(total_cost) FROM movement_by_month
    UNION ALL SELECT 'chain_therapy_matrix', 'chain', list(total_cost) FROM chain_therapy_matrix
    UNION ALL SELECT 'top_products', 'chain', list(total_cost) FROM top_products
    UNION ALL SELECT 'store_value_by_chain', 'chain', list(total_cost) FROM store_value_by_chain
    UNION ALL SELECT 'movement_by_therapy', 'movement', list(total_cost) FROM movement_by_therapy
    UNION ALL SELECT 'gainers_decliners', 'movement', list(total_cost) FROM gainers_decliners
    UNION ALL SELECT 'dead_stock_list', 'movement', list(total_cost) FROM dead_stock_list
    UNION ALL SELECT 'geography_rollup', 'geography', list(total_cost) FROM geography_rollup
    UNION ALL
    SELECT 'data_quality_summary', 'quality', list(quarantined_value) FROM data_quality_summary
    UNION ALL SELECT 'unmapped_categories', 'quality', list(total_cost) FROM unmapped_categories
)
SELECT
    dataset, page,
    coalesce(len(controls), 0) AS row_count,
    coalesce(list_sum(controls), 0) AS control_total
FROM datasets
