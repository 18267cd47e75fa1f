-- uses: clean_lines
WITH pincodes AS (
    SELECT DISTINCT ON (store_code) store_code, pincode
    FROM clean_lines
    WHERE pincode IS NOT NULL
    GROUP BY store_code, pincode
    ORDER BY count(*) DESC, pincode
)
SELECT s.store_code, store_name, account_name, state, city, p.pincode
FROM (SELECT DISTINCT ON (store_code) * FROM clean_lines ORDER BY line_no) AS s
LEFT JOIN pincodes AS p ON p.store_code IS NOT DISTINCT FROM s.store_code
