-- uses: label_months
WITH reports AS (
    SELECT
        account_name, store_code, month_date,
        coalesce(sum(stock_cost_value) FILTER (stock_qty >= 0), 0) AS cost
    FROM stock_history
    JOIN label_months USING (report_month)
    WHERE month_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_name, store_code, delivered.month_date,
    max(r.month_date) FILTER (r.month_date < delivered.month_date) AS last_reported,
    min(r.month_date) FILTER (r.month_date > delivered.month_date) AS next_reported,
    arg_max(cost, r.month_date) FILTER (r.month_date < delivered.month_date) AS last_value
FROM reports AS r
JOIN (SELECT DISTINCT account_name, month_date FROM reports) AS delivered USING (account_name)
WHERE store_code IS NOT NULL
GROUP BY account_name, store_code, delivered.month_date
HAVING last_reported IS NOT NULL AND NOT bool_or(r.month_date = delivered.month_date)
