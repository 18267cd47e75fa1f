-- uses: fact_inventory, quarantine_negative_stock, dim_date, dim_store, dim_product
-- uses: category_counts, reconcile_totals
WITH sizes (table_name, row_count, total_cost) AS (
    SELECT 'fact_inventory', count(*), coalesce(sum(stock_cost_value), 0) FROM fact_inventory
    UNION ALL
    SELECT 'quarantine_negative_stock', count(*), coalesce(sum(stock_cost_value), 0)
    FROM quarantine_negative_stock
    UNION ALL
    SELECT 'category_counts', count(*), coalesce(sum(total_stock_cost_value), 0)
    FROM category_counts
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_store', count(*), NULL FROM dim_store
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
)
SELECT
    *,
    CASE
        WHEN (SELECT diff <> 0 FROM reconcile_totals) THEN 'MISMATCH'
        WHEN (SELECT count(*) <> count(DISTINCT month_date) FROM dim_date) THEN 'BAD_MONTH'
        ELSE 'OK'
    END AS status
FROM sizes
