-- uses: feed_cells
WITH stores AS (
    SELECT upper(store_name) AS store_name, count(*) AS row_count
    FROM feed_cells
    WHERE account_name = 'CHAIN_C'
    GROUP BY ALL
)
SELECT DISTINCT ON (store_name)
    store_name, keyword,
    coalesce(city, 'OTHER') AS city,
    coalesce(state, 'MAHARASHTRA') AS state,
    row_count
FROM stores
LEFT JOIN place_keywords ON contains(store_name, keyword)
ORDER BY priority
