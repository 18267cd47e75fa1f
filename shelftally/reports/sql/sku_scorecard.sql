-- uses: sku_lines, stock_months
WITH cells AS (
    SELECT
        sku_no, month_date, is_latest,
        sum(coalesce(stock_cost_value, 0)) AS cost,
        count(DISTINCT [store_code]) AS distinct_stores
    FROM sku_lines
    JOIN stock_months USING (month_date)
    GROUP BY ALL
)
SELECT
    c.sku_no, c.month_date, c.cost AS total_cost,
    rank() OVER (ORDER BY c.cost DESC) AS rank_by_value,
    (100 * sum(c.cost) OVER (ORDER BY c.cost DESC)) / nullif(100 * sum(c.cost) OVER (), 0)
        AS cumulative_value_pct,
    if(cumulative_value_pct <= 0.80, 'A', if(cumulative_value_pct <= 0.95, 'B', 'C')) AS abc_class,
    c.distinct_stores,
    p.cost AS prior_month_value,
    (c.cost - p.cost) / nullif(p.cost, 0) AS mom_delta_pct
FROM cells AS c
LEFT JOIN cells AS p ON p.sku_no = c.sku_no AND p.month_date + INTERVAL 1 MONTH = c.month_date
WHERE c.is_latest
