SELECT
    report_month, account_name,
    count(*) AS source_rows,
    count(*) FILTER (stock_qty >= 0) AS clean_rows,
    count(*) FILTER (stock_qty < 0) AS quarantined_rows,
    count(*) - count(stock_qty) AS null_qty_rows,
    count(DISTINCT [store_code, product_code]) FILTER (stock_qty >= 0) AS fact_rows,
    coalesce(sum(stock_cost_value), 0) AS raw_total,
    coalesce(sum(stock_cost_value) FILTER (stock_qty >= 0), 0) AS fact_total,
    coalesce(sum(stock_cost_value) FILTER (stock_qty < 0), 0) AS quarantined_total,
    raw_total - fact_total - quarantined_total AS diff,
    if(diff = 0, 'OK', 'MISMATCH') AS status
FROM stock_history
GROUP BY report_month, account_name
