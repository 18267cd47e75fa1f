-- uses: recent_stock
SELECT * EXCLUDE (earlier) FROM (
    SELECT
        month_date, account_name,
        sum(stock_cost_value) FILTER (age = 0) AS total_cost,
        sum(stock_cost_value) FILTER (age > 0) AS earlier,
        earlier / count(DISTINCT age) FILTER (age > 0 AND stock_cost_value IS NOT NULL)
            AS l3m_avg_value,
        (count(DISTINCT age) FILTER (age > 0 AND stock_cost_value IS NOT NULL))::INT
            AS months_averaged,
        (coalesce(total_cost, 0) * months_averaged - earlier) / nullif(earlier, 0)
            AS current_vs_l3m_pct
    FROM recent_stock
    GROUP BY month_date, account_name
)
