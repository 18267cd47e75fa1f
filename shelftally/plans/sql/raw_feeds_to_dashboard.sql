-- uses: current_lines, label_months, therapy_areas
WITH clean AS (
    SELECT
        *, row_number() OVER (ORDER BY report_month, account_name, store_name, src_row) AS line_no
    FROM current_lines
    JOIN label_months USING (report_month)
    WHERE stock_qty >= 0
), aged AS (
    SELECT
        (l.month_date + to_months(age))::DATE AS month_date, age, s.account_name, s.state,
        clean_therapy_area, l.store_code, l.product_code, l.stock_qty, l.stock_cost_value
    FROM (SELECT *, unnest([0, 1]) AS age FROM clean) AS l
    JOIN (SELECT DISTINCT ON (store_code) * FROM clean ORDER BY line_no) AS s
        ON s.store_code IS NOT DISTINCT FROM l.store_code
    JOIN (SELECT DISTINCT ON (product_code) * FROM clean ORDER BY line_no) AS p
        ON p.product_code IS NOT DISTINCT FROM l.product_code
    LEFT JOIN therapy_areas AS t ON t.category = p.category
)
SELECT
    month_date, account_name, state, clean_therapy_area,
    sum(stock_qty) FILTER (age = 0) AS total_qty,
    sum(stock_cost_value) FILTER (age = 0) AS total_cost,
    count(DISTINCT [product_code]) FILTER (age = 0) AS distinct_skus,
    count(DISTINCT [store_code]) FILTER (age = 0) AS distinct_stores,
    sum(stock_cost_value) FILTER (age = 1) AS prior_month_value,
    coalesce(total_cost, 0) - coalesce(prior_month_value, 0) AS mom_delta_value
FROM aged
SEMI JOIN clean USING (month_date)
GROUP BY month_date, account_name, state, clean_therapy_area
