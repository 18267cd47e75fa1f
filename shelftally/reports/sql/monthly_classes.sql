-- Each product name's value and class in each month, over all chains.
-- uses: star_join
SELECT
    month_date, product_name,
    sum(coalesce(stock_cost_value, 0)) AS cost,
    (100 * sum(cost) OVER (PARTITION BY month_date ORDER BY cost DESC))
        / nullif(100 * sum(cost) OVER (PARTITION BY month_date), 0) AS share,
    if(share <= 0.80, 'A', if(share <= 0.95, 'B', 'C')) AS abc_class
FROM star_join
WHERE month_date IS NOT NULL
GROUP BY month_date, product_name
