-- uses: clean_lines, stock_months
WITH islands AS (
    SELECT
        store_code, product_code, month_date, is_latest,
        sum(stock_qty) AS qty,
        sum(coalesce(stock_cost_value, 0)) AS cost,
        month_date - to_months(
            row_number() OVER (PARTITION BY store_code, product_code, qty ORDER BY month_date)::INT
        ) AS island
    FROM clean_lines
    JOIN stock_months USING (month_date)
    GROUP BY store_code, product_code, month_date, is_latest
)
SELECT
    store_code, product_code,
    max(month_date) AS month_date,
    min(month_date) AS unchanged_since,
    (count(*) - 1)::INT AS months_dead,
    qty AS total_qty,
    arg_max(cost, month_date) AS total_cost
FROM islands
WHERE qty > 0
GROUP BY store_code, product_code, qty, island
HAVING bool_or(is_latest) AND count(*) > 1
