-- uses: recent_stock
SELECT
    month_date, account_name,
    sum(stock_cost_value) FILTER (age = 0) AS total_cost,
    sum(stock_cost_value) FILTER (age = 1) AS prior_month_value,
    coalesce(total_cost, 0) - coalesce(prior_month_value, 0) AS mom_delta_value,
    mom_delta_value / nullif(prior_month_value, 0) AS mom_delta_pct
FROM recent_stock
WHERE age <= 1
GROUP BY month_date, account_name
