SELECT * FROM (
    SELECT DISTINCT ON (sku_no) sku_no, product_name, manufacturer_name
    FROM sku_reference
    WHERE sku_no <> 'SKU Not Found'
    ORDER BY src_row
)
UNION ALL
SELECT 'SKU Not Found', NULL, NULL
