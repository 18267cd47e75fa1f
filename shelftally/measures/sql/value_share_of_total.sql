-- uses: clean_lines
SELECT
    month_date, store_code, product_code,
    sum(stock_cost_value) AS total_cost,
    total_cost / nullif(sum(total_cost) OVER (PARTITION BY month_date), 0) AS value_pct_of_total
FROM clean_lines
WHERE month_date IS NOT NULL
GROUP BY month_date, store_code, product_code
