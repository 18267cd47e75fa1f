-- uses: star_join, quarantine_negative_stock
SELECT
    count(*) AS fact_rows,
    count(*) - count(pincode) AS rows_null_pincode,
    count(*) - count(clean_therapy_area) AS rows_unmapped_category,
    (SELECT count(*) FROM quarantine_negative_stock) AS quarantined_rows,
    (SELECT sum(stock_cost_value) FROM quarantine_negative_stock) AS quarantined_value
FROM star_join
