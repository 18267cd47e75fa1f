-- uses: star_join
SELECT
    product_name,
    sum(coalesce(stock_cost_value, 0)) AS total_cost,
    rank() OVER (ORDER BY total_cost DESC) AS rank_by_value,
    (100 * sum(total_cost) OVER (ORDER BY total_cost DESC))
        / nullif(100 * sum(total_cost) OVER (), 0) AS cumulative_value_pct,
    if(cumulative_value_pct <= 0.80, 'A', if(cumulative_value_pct <= 0.95, 'B', 'C')) AS abc_class
FROM star_join
GROUP BY product_name
