WITH pairs AS (
    SELECT account_name, store_code, product_code
    FROM stock_history
    WHERE store_code IS NOT NULL AND product_code IS NOT NULL
    GROUP BY account_name, store_code, product_code
    QUALIFY row_number() OVER (
        PARTITION BY account_name ORDER BY count(*) DESC, store_code, product_code
    ) <= 3
)
SELECT
    account_name, store_code, product_code, report_month,
    count(*) AS raw_rows,
    sum(stock_qty) AS raw_qty,
    sum(stock_cost_value) AS raw_cost,
    sum(stock_qty) FILTER (stock_qty >= 0) AS fact_qty,
    sum(stock_cost_value) FILTER (stock_qty >= 0) AS fact_cost,
    sum(stock_cost_value) FILTER (stock_qty < 0) AS quarantined_cost,
    coalesce(raw_cost, 0) = coalesce(fact_cost, 0) + coalesce(quarantined_cost, 0) AS cost_agrees
FROM stock_history
JOIN pairs USING (account_name, store_code, product_code)
GROUP BY account_name, store_code, product_code, report_month
