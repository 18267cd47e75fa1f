-- The postal directory's entries with their keys.
WITH trimmed AS (
    SELECT
        src_row,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (src_row)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ), '')
    FROM pincode_master
)
SELECT src_row, nullif(regexp_replace(pin_code, '\.0$', ''), '') AS pincode, state, district AS city
FROM trimmed
