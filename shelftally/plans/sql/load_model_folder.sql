-- uses: star_join, reconcile_totals
SELECT
    month_date, account_name, clean_therapy_area,
    count(*) AS fact_rows,
    sum(stock_qty) AS total_qty,
    sum(stock_cost_value) AS total_cost,
    sum(stock_mrp_value) AS total_mrp,
    (SELECT if(diff = 0, 'PASS', 'FAIL') FROM reconcile_totals) AS verdict
FROM star_join
GROUP BY month_date, account_name, clean_therapy_area
