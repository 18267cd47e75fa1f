-- uses: star_join
SELECT 'account' AS breakdown, account_name AS member_name, sum(stock_cost_value) AS total_cost
FROM star_join
GROUP BY account_name
UNION ALL
SELECT 'state', state, sum(stock_cost_value) FROM star_join GROUP BY state
