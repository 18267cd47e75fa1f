-- uses: quarantine_negative_stock
SELECT
    'direct' AS filter_kind, account_name,
    count(*) AS quarantined_rows,
    sum(stock_cost_value) AS quarantined_value,
    sum(stock_cost_value) AS value_if_filtered
FROM quarantine_negative_stock
GROUP BY account_name
UNION ALL
SELECT 'none', NULL, count(*), sum(stock_cost_value), NULL FROM quarantine_negative_stock
UNION ALL
SELECT 'dimension', 'CHAIN_B', count(*), sum(stock_cost_value), NULL FROM quarantine_negative_stock
