-- The conformed lines of all deliveries, before places are looked up.
-- Integer arithmetic rounds half to even: add half a step, less one if the quotient is even.
-- uses: feed_cells, feed_numbers
WITH rounded AS (
    SELECT
        src_row, account_name, amount_name,
        coalesce(units, 0) AS n,
        1000000000000000000::HUGEINT AS cent,
        (sign(n) * ((2 * abs(n) + cent - 1 + abs(n) // cent % 2) // (2 * cent)))::DECIMAL(18, 0)
            * 0.01::DECIMAL(19, 2) AS amount
    FROM feed_numbers
), amounts AS (
    SELECT
        src_row, account_name,
        max(amount) FILTER (amount_name = 'stock_qty') AS stock_qty,
        max(amount) FILTER (amount_name = 'stock_cost_value') AS stock_cost_value,
        max(amount) FILTER (amount_name = 'stock_mrp_value') AS stock_mrp_value,
        max(n) FILTER (amount_name = 'stock_qty') AS q,
        max(n) FILTER (amount_name = 'stock_cost_value') * 10000 AS c
    FROM rounded
    GROUP BY ALL
)
SELECT
    src_row, report_month, account_name, store_code,
    upper(store_name) AS store_name,
    nullif(regexp_replace(pincode, '\.0$', ''), '') AS pincode,
    coalesce(upper(state), if(account_name = 'CHAIN_A', 'WEST BENGAL', 'TELANGANA')) AS state,
    coalesce(upper(city), if(account_name = 'CHAIN_A', 'UNASSIGNED', 'HYDERABAD')) AS city,
    product_code,
    upper(product_name) AS product_name,
    coalesce(
        upper(category),
        CASE account_name
            WHEN 'CHAIN_A' THEN 'PHARMA' WHEN 'CHAIN_B' THEN 'MEDICINES' ELSE 'GENERAL'
        END
    ) AS category,
    coalesce(upper(manufacturer_name), 'UNASSIGNED') AS manufacturer_name,
    a.stock_qty::DECIMAL(18, 2) AS stock_qty,
    a.stock_cost_value::DECIMAL(18, 2) AS stock_cost_value,
    a.stock_mrp_value::DECIMAL(18, 2) AS stock_mrp_value,
    (try_cast(
        if(q > 0, sign(c) * ((2 * abs(c) + q - 1 + abs(c) // q % 2) // (2 * q)), 0)
        AS DECIMAL(18, 0)
    ) * 0.0001::DECIMAL(19, 4))::DECIMAL(18, 4) AS unit_cost,
    received_at
FROM feed_cells
JOIN amounts AS a USING (src_row, account_name)
