-- For each month with stock, the described fact rows of it and of the three calendar months before.
-- uses: star_join, stock_months
SELECT m.*, age, s.* EXCLUDE (month_date)
FROM (SELECT *, unnest([0, 1, 2, 3]) AS age FROM star_join) AS s
JOIN stock_months AS m ON m.month_date = s.month_date + to_months(age)
