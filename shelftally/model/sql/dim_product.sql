-- uses: clean_lines, therapy_areas
SELECT product_code, product_name, category, manufacturer_name, clean_therapy_area
FROM (SELECT DISTINCT ON (product_code) * FROM clean_lines ORDER BY line_no)
LEFT JOIN therapy_areas USING (category)
