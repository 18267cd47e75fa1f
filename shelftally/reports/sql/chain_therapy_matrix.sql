-- uses: star_join
SELECT
    (2 - grouping(account_name) - grouping(clean_therapy_area))::INT AS level_no,
    account_name, clean_therapy_area,
    sum(stock_cost_value) AS total_cost,
    total_cost / nullif((SELECT sum(stock_cost_value) FROM star_join), 0) AS value_pct_of_total
FROM star_join
GROUP BY ROLLUP (account_name, clean_therapy_area)
