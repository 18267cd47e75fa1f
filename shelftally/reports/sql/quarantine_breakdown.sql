-- uses: quarantine_negative_stock
SELECT
    code_kind, account_name, member_code,
    count(*) AS quarantined_rows,
    sum(stock_qty) AS quarantined_qty,
    sum(stock_cost_value) AS quarantined_value,
    count(DISTINCT report_month) AS months_affected
FROM quarantine_negative_stock
UNPIVOT INCLUDE NULLS (member_code FOR code_kind IN (store_code AS store, product_code AS product))
GROUP BY ALL
