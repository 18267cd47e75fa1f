-- uses: feed_lines
SELECT
    account_name, report_month, received_at,
    count(*) AS delivered_rows,
    received_at = max(received_at) OVER (PARTITION BY account_name, report_month) AS is_current,
    if(is_current, count(*), 0) AS stored_rows,
    if(is_current, sum(stock_cost_value), 0) AS stored_cost
FROM feed_lines
GROUP BY account_name, report_month, received_at
