-- uses: star_join
SELECT state, city, sum(stock_cost_value) AS total_cost FROM star_join GROUP BY ALL
