-- uses: clean_lines
WITH RECURSIVE entries AS (
    SELECT DISTINCT account_name, product_code, sku_no
    FROM sku_reference
    WHERE sku_no <> 'SKU Not Found' AND account_name IS NOT NULL AND product_code IS NOT NULL
), links AS (
    SELECT DISTINCT a.sku_no, b.sku_no AS other
    FROM entries AS a
    JOIN entries AS b USING (account_name, product_code)
), reach AS (
    FROM links
    UNION
    SELECT r.sku_no, l.other FROM reach AS r JOIN links AS l ON l.sku_no = r.other
), skus AS (
    SELECT sku_no, min(other) AS family_sku, count(*) AS family_skus FROM reach GROUP BY ALL
), codes AS (
    SELECT DISTINCT account_name, product_code, family_sku, family_skus
    FROM entries
    JOIN skus USING (sku_no)
), costs AS (
    SELECT account_name, product_code, sum(stock_cost_value) AS cost FROM clean_lines GROUP BY ALL
)
SELECT
    account_name, product_code, family_sku,
    count(*) OVER (PARTITION BY family_sku) AS family_codes,
    family_skus,
    coalesce(sum(cost) OVER (PARTITION BY family_sku), 0) AS family_cost
FROM codes
LEFT JOIN costs USING (account_name, product_code)
