-- uses: recent_stock
SELECT
    month_date, store_code, product_code,
    sum(stock_cost_value) FILTER (age = 0) AS total_cost,
    sum(stock_cost_value) FILTER (age = 1) AS prior_month_value,
    coalesce(total_cost, 0) - coalesce(prior_month_value, 0) AS mom_delta_value,
    mom_delta_value / nullif(prior_month_value, 0) AS mom_delta_pct,
    sum(stock_qty) FILTER (age = 0) AS total_qty,
    sum(stock_qty) FILTER (age = 1) AS prior_month_qty,
    if(prior_month_value IS NOT NULL AND coalesce(total_qty, 0) = prior_month_qty, 'Dead', 'Moving')
        AS dead_stock_flag
FROM recent_stock
WHERE age <= 1
GROUP BY month_date, store_code, product_code
