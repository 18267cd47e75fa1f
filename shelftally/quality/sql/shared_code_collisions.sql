-- uses: clean_lines
SELECT
    code_kind, shared_code, account_name,
    count(*) AS row_count,
    sum(stock_cost_value) AS total_cost,
    arg_min(account_name, min(line_no)) OVER code AS credited_account
FROM clean_lines
UNPIVOT (shared_code FOR code_kind IN (store_code AS store, product_code AS product))
GROUP BY code_kind, shared_code, account_name
WINDOW code AS (PARTITION BY code_kind, shared_code)
QUALIFY count(*) OVER code > 1
