-- uses: star_join
SELECT
    month_date, store_code, product_name,
    sum(coalesce(stock_cost_value, 0)) AS total_cost,
    rank() OVER (store ORDER BY total_cost DESC) AS rank_by_value,
    (100 * sum(total_cost) OVER (store ORDER BY total_cost DESC))
        / nullif(100 * sum(total_cost) OVER store, 0) AS cumulative_value_pct,
    if(cumulative_value_pct <= 0.80, 'A', if(cumulative_value_pct <= 0.95, 'B', 'C')) AS abc_class
FROM star_join
WHERE month_date IS NOT NULL
GROUP BY month_date, store_code, product_name
WINDOW store AS (PARTITION BY month_date, store_code)
