-- uses: store_map_entries, pincode_entries, fallback_entries
WITH keyed AS (
    SELECT
        *,
        nullif(replace(store_code, '.0', '').regexp_replace(edges, '', 'g'), '')
            .regexp_replace('\.0$', '').ltrim('0').regexp_replace('^$', '0') AS code_key,
        nullif(regexp_replace(store_name, edges, '', 'g'), '')
            .upper().regexp_replace('[\s\v\x85\pZ]+', ' ', 'g') AS name_key
    FROM (SELECT *, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$' AS edges FROM stock_history)
    WHERE account_name = 'CHAIN_C'
),
repaired AS (
    SELECT
        s.src_row, report_month, s.store_code, stock_cost_value,
        s.pincode AS old_pincode, s.state AS old_state, s.city AS old_city,
        coalesce(s.pincode, m.pincode, if(f.pincode IN ('nan', 'None', '#N/A'), NULL, f.pincode))
            AS pincode,
        coalesce(
            nullif(s.state, 'UNASSIGNED'),
            nullif(upper(coalesce(p.state, f.state)), 'UNASSIGNED'),
            s.state
        ) AS state,
        coalesce(
            nullif(s.city, 'UNASSIGNED'),
            nullif(upper(coalesce(p.city, f.city)), 'UNASSIGNED'),
            s.city
        ) AS city
    FROM keyed AS s
    LEFT JOIN (
        SELECT DISTINCT ON (code_key, name_key) * FROM store_map_entries ORDER BY src_row
    ) AS m ON m.code_key = s.code_key AND m.name_key = s.name_key
    LEFT JOIN (SELECT DISTINCT ON (pincode) * FROM pincode_entries ORDER BY src_row) AS p
        ON p.pincode = m.pincode
    LEFT JOIN (SELECT DISTINCT ON (code_key) * FROM fallback_entries ORDER BY src_row) AS f
        ON f.code_key = s.code_key
)
SELECT * FROM repaired
WHERE [pincode, state, city] IS DISTINCT FROM [old_pincode, old_state, old_city]
