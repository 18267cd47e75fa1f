-- uses: recent_stock
SELECT
    store_code, product_code, month_date, store_name, product_name,
    sum(stock_qty) FILTER (age = 0) AS total_qty,
    sum(stock_cost_value) FILTER (age = 0) AS total_cost,
    sum(stock_qty) FILTER (age = 1) AS prior_month_qty,
    sum(stock_cost_value) FILTER (age = 1) AS prior_month_value
FROM recent_stock
WHERE is_latest
GROUP BY ALL
HAVING prior_month_value IS NOT NULL AND coalesce(total_qty, 0) = prior_month_qty
