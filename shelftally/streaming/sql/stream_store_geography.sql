-- uses: located_lines
SELECT
    report_month, received_at, state, city,
    count(*) AS row_count,
    count(*) - count(pincode) AS rows_without_pincode,
    count(DISTINCT [store_code]) AS distinct_stores
FROM located_lines
WHERE account_name = 'CHAIN_C'
GROUP BY ALL
