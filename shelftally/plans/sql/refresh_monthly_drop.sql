-- uses: current_lines
SELECT
    report_month, account_name, store_code, origin,
    count(*) AS row_count,
    count(*) FILTER (stock_qty < 0) AS quarantined_rows,
    count(*) - count(pincode) AS rows_without_pincode,
    coalesce(sum(stock_qty) FILTER (stock_qty >= 0), 0) AS total_qty,
    coalesce(sum(stock_cost_value) FILTER (stock_qty >= 0), 0) AS total_cost
FROM (
    SELECT *, 'feed' AS origin FROM current_lines
    UNION ALL BY NAME
    SELECT *, 'history' AS origin
    FROM stock_history
    ANTI JOIN current_lines USING (report_month, account_name)
)
GROUP BY ALL
