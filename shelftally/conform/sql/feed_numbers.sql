-- Every amount cell, with its value as a whole number of 1e-20; null if it is not a number.
-- uses: feed_cells
SELECT
    src_row, account_name, report_month, received_at, amount_name, cell,
    CASE
        WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN replace(try_cast(cell AS DECIMAL(32, 20))::VARCHAR, '.', '')::HUGEINT
    END AS units
FROM feed_cells
UNPIVOT INCLUDE NULLS (cell FOR amount_name IN (stock_qty, stock_cost_value, stock_mrp_value))
