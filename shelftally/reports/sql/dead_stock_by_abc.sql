-- uses: recent_stock, monthly_classes
WITH pairs AS (
    SELECT
        month_date, account_name, store_code, product_code, product_name,
        sum(coalesce(stock_cost_value, 0)) FILTER (age = 0) AS cost,
        sum(stock_qty) FILTER (age = 0) = sum(stock_qty) FILTER (age = 1) AS is_dead
    FROM recent_stock
    WHERE is_latest
    GROUP BY ALL
    HAVING min(age) = 0
)
SELECT
    account_name, abc_class, p.month_date,
    count(*) AS pair_count,
    sum(p.cost) AS total_cost,
    count(*) FILTER (is_dead) AS dead_pairs,
    sum(if(is_dead, p.cost, 0)) AS dead_cost
FROM pairs AS p
JOIN monthly_classes AS c
    ON c.month_date = p.month_date AND c.product_name IS NOT DISTINCT FROM p.product_name
GROUP BY ALL
