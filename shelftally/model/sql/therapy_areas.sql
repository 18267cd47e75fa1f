-- The first entry of each listed category.
SELECT DISTINCT ON (category) category, clean_therapy_area
FROM category_map
WHERE category IS NOT NULL
ORDER BY src_row
