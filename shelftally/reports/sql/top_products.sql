-- uses: recent_stock
SELECT
    account_name, product_name, month_date,
    sum(coalesce(stock_cost_value, 0)) AS total_cost,
    rank() OVER (account ORDER BY total_cost DESC) AS rank_by_value,
    (100 * sum(total_cost) OVER (account ORDER BY total_cost DESC))
        / nullif(100 * sum(total_cost) OVER account, 0) AS cumulative_value_pct,
    if(cumulative_value_pct <= 0.80, 'A', if(cumulative_value_pct <= 0.95, 'B', 'C')) AS abc_class
FROM recent_stock
WHERE is_latest AND age = 0
GROUP BY account_name, product_name, month_date
WINDOW account AS (PARTITION BY account_name)
QUALIFY rank_by_value <= 20
