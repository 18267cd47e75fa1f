-- The clean lines with their SKU.
-- uses: clean_lines
SELECT
    l.*, coalesce(r.sku_no, 'SKU Not Found') AS sku_no, r.src_row IS NOT NULL AS is_listed
FROM clean_lines AS l
LEFT JOIN (
    SELECT DISTINCT ON (account_name, product_code) * FROM sku_reference ORDER BY src_row
) AS r USING (account_name, product_code)
