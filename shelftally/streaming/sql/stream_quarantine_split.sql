SELECT
    if(stock_qty >= 0, 'clean', if(stock_qty < 0, 'quarantine', 'rejected')) AS destination,
    report_month, account_name,
    count(*) AS row_count,
    coalesce(sum(stock_cost_value), 0) AS total_cost
FROM stock_history
GROUP BY ALL
