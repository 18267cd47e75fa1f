-- uses: monthly_classes, stock_months
WITH moves AS (
    SELECT
        coalesce(c.month_date, p.month_date + INTERVAL 1 MONTH)::DATE AS month_date,
        coalesce(p.abc_class, 'NONE') AS prior_class,
        coalesce(c.abc_class, 'NONE') AS abc_class,
        count(*) AS product_count,
        sum(coalesce(c.cost, 0)) AS total_cost,
        sum(coalesce(p.cost, 0)) AS prior_month_value
    FROM monthly_classes AS c
    FULL JOIN monthly_classes AS p
        ON p.month_date + INTERVAL 1 MONTH = c.month_date
        AND p.product_name IS NOT DISTINCT FROM c.product_name
    GROUP BY ALL
)
SELECT *
FROM moves
WHERE month_date IN (SELECT month_date FROM stock_months)
    AND month_date - INTERVAL 1 MONTH IN (SELECT month_date FROM stock_months)
