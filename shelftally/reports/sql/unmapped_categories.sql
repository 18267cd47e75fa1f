-- uses: category_counts
SELECT category, row_count, distinct_skus, total_stock_cost_value AS total_cost
FROM category_counts
WHERE clean_therapy_area IS NULL
