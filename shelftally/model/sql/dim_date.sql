-- uses: clean_lines
SELECT
    report_month, month_date,
    monthname(month_date) AS month_name,
    month(month_date)::INT AS month_number,
    year(month_date)::INT AS year_number,
    strftime(month_date, '%b %Y') AS month_year,
    strftime(month_date, '%Y%m')::INT AS month_year_sort,
    if(month_date IS NULL, NULL, dense_rank() OVER (ORDER BY month_date))::INT AS month_position
FROM (SELECT DISTINCT report_month, month_date FROM clean_lines)
