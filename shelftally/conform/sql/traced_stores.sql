-- The third chain's stores with their keys, their places and where the main lookup ended.
-- uses: feed_cells, store_map_entries, pincode_entries, fallback_entries
WITH stores AS (
    SELECT
        store_code,
        upper(store_name) AS store_name,
        store_code.regexp_replace('\.0$', '').ltrim('0').regexp_replace('^$', '0') AS code_key,
        regexp_replace(upper(store_name), '[\s\v\x85\pZ]+', ' ', 'g') AS name_key,
        count(*) AS row_count
    FROM feed_cells
    WHERE account_name = 'CHAIN_C'
    GROUP BY ALL
)
SELECT
    s.*,
    coalesce(m.pincode, if(f.pincode IN ('nan', 'None', '#N/A'), NULL, f.pincode)) AS pincode,
    upper(coalesce(p.state, f.state, 'UNASSIGNED')) AS state,
    upper(coalesce(p.city, f.city, 'UNASSIGNED')) AS city,
    CASE
        WHEN NOT EXISTS (FROM store_map_entries AS e WHERE e.code_key = s.code_key)
            THEN 'CODE_UNKNOWN'
        WHEN m.src_row IS NULL THEN 'NAME_DIFFERS'
        WHEN m.pincode IS NULL THEN 'NO_PINCODE'
        WHEN p.src_row IS NULL THEN 'PINCODE_UNLISTED'
        ELSE 'MASTER_INCOMPLETE'
    END AS reason
FROM stores AS s
LEFT JOIN (SELECT DISTINCT ON (code_key, name_key) * FROM store_map_entries ORDER BY src_row) AS m
    ON m.code_key = s.code_key AND m.name_key = s.name_key
LEFT JOIN (SELECT DISTINCT ON (pincode) * FROM pincode_entries ORDER BY src_row) AS p
    ON p.pincode = m.pincode
LEFT JOIN (SELECT DISTINCT ON (code_key) * FROM fallback_entries ORDER BY src_row) AS f
    ON f.code_key = s.code_key
