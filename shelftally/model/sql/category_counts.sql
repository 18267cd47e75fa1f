-- uses: clean_lines, therapy_areas
SELECT
    category,
    count(*) AS row_count,
    count(DISTINCT [product_code]) AS distinct_skus,
    sum(stock_cost_value) AS total_stock_cost_value,
    clean_therapy_area
FROM clean_lines
LEFT JOIN therapy_areas USING (category)
GROUP BY ALL
