SELECT * EXCLUDE (loaded_at)
FROM stock_history
ORDER BY report_month, account_name, store_name, src_row
LIMIT 50000
