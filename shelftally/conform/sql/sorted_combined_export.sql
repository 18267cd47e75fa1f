SELECT
    src_row,
    row_number() OVER (ORDER BY report_month, account_name, store_name, src_row) AS sort_position,
    report_month, account_name, store_name
FROM stock_history
