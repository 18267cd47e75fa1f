-- uses: category_counts, therapy_areas
SELECT
    coalesce(c.category, m.category) AS category,
    coalesce(row_count, 0) AS row_count,
    total_stock_cost_value,
    m.clean_therapy_area,
    CASE
        WHEN c.row_count IS NULL THEN 'UNUSED'
        WHEN m.category IS NULL THEN 'NEW'
        WHEN m.clean_therapy_area IS NULL THEN 'BLANK'
        ELSE 'MAPPED'
    END AS status
FROM category_counts AS c
FULL JOIN therapy_areas AS m ON m.category = c.category
