SELECT grouping(report_month) = 1 AS is_total, report_month, account_name, count(*) AS row_count
FROM stock_history
GROUP BY GROUPING SETS ((report_month, account_name), ())
