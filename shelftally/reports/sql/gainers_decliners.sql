-- uses: recent_stock
WITH changes AS (
    SELECT
        month_date, product_name, store_name,
        sum(stock_cost_value) FILTER (age = 0) AS total_cost,
        sum(stock_cost_value) FILTER (age = 1) AS prior_month_value,
        coalesce(total_cost, 0) - coalesce(prior_month_value, 0) AS mom_delta_value,
        mom_delta_value / nullif(prior_month_value, 0) AS mom_delta_pct
    FROM recent_stock
    WHERE age <= 1 AND is_latest
    GROUP BY month_date, product_name, store_name
)
SELECT * FROM (
    SELECT
        'gainer' AS direction,
        row_number() OVER (ORDER BY mom_delta_value DESC, product_name, store_name)
            AS list_position,
        *
    FROM changes
    UNION ALL
    SELECT 'decliner', row_number() OVER (ORDER BY mom_delta_value, product_name, store_name), *
    FROM changes
)
WHERE list_position <= 20
