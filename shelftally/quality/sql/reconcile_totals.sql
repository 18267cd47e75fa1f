SELECT
    coalesce(sum(stock_cost_value), 0) AS raw_total,
    coalesce(sum(stock_cost_value) FILTER (stock_qty >= 0), 0) AS fact_total,
    coalesce(sum(stock_cost_value) FILTER (stock_qty < 0), 0) AS quarantined_total,
    raw_total - fact_total - quarantined_total AS diff,
    count(*) - count(stock_qty) AS null_qty_rows,
    if(diff = 0, 'OK', 'MISMATCH') AS status
FROM stock_history
