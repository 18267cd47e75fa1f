-- uses: recent_stock
WITH positions AS (
    SELECT
        month_date, fact_account AS account_name, store_code, product_code,
        sum(coalesce(stock_cost_value, 0)) FILTER (age = 0) AS closing,
        sum(coalesce(stock_cost_value, 0)) FILTER (age = 1) AS opening
    FROM recent_stock
    WHERE age <= 1
    GROUP BY ALL
)
SELECT
    month_date, account_name,
    sum(coalesce(opening, 0)) AS opening_value,
    sum(if(opening IS NULL, closing, 0)) AS new_value,
    sum(if(closing IS NULL, -opening, 0)) AS vanished_value,
    sum(if(closing > opening, closing - opening, 0)) AS increased_value,
    sum(if(closing < opening, closing - opening, 0)) AS decreased_value,
    sum(coalesce(closing, 0)) AS closing_value
FROM positions
GROUP BY ALL
