-- uses: label_months
SELECT
    loaded_at::DATE AS load_date, account_name,
    count(*) AS row_count,
    count(*) FILTER (stock_qty < 0) AS negative_rows,
    count(*) FILTER (loaded_at >= month_date + INTERVAL 1 MONTH + INTERVAL 10 DAY) AS late_rows,
    coalesce(sum(stock_cost_value), 0) AS total_cost
FROM stock_history
JOIN label_months USING (report_month)
GROUP BY ALL
