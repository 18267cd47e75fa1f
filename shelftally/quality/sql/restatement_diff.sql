-- The stored history counts as the oldest delivery of its month and chain.
-- uses: feed_lines
WITH ranked AS (
    SELECT
        *,
        dense_rank() OVER (
            PARTITION BY account_name, report_month ORDER BY received_at DESC NULLS LAST
        ) AS recency
    FROM (FROM feed_lines UNION ALL BY NAME FROM stock_history)
), sides AS (
    SELECT
        account_name, report_month, store_code, product_code,
        sum(coalesce(stock_qty, 0)) FILTER (recency = 2) AS old_qty,
        sum(coalesce(stock_cost_value, 0)) FILTER (recency = 2) AS old_cost,
        sum(stock_qty) FILTER (recency = 1) AS new_qty,
        sum(stock_cost_value) FILTER (recency = 1) AS new_cost
    FROM ranked
    SEMI JOIN (FROM ranked WHERE recency = 2) USING (account_name, report_month)
    GROUP BY ALL
)
SELECT
    account_name, report_month, store_code, product_code,
    if(old_qty IS NULL, 'ADDED', if(new_qty IS NULL, 'REMOVED', 'CHANGED')) AS change_kind,
    old_qty, old_cost, new_qty, new_cost
FROM sides
WHERE old_qty IS DISTINCT FROM new_qty OR old_cost IS DISTINCT FROM new_cost
