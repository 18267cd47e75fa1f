-- The lines that the model is built from, with their month and their place in canonical order.
-- uses: label_months
SELECT *, row_number() OVER (ORDER BY report_month, account_name, store_name, src_row) AS line_no
FROM stock_history
JOIN label_months USING (report_month)
WHERE stock_qty >= 0
