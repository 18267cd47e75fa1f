-- The third chain's store-map entries with their keys.
WITH trimmed AS (
    SELECT
        src_row,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (src_row)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ), '')
    FROM store_map
)
SELECT
    src_row,
    string_split(branch, ':')[-1].regexp_replace('\.0$', '').ltrim('0').regexp_replace('^$', '0')
        AS code_key,
    regexp_replace(upper(br_name), '[\s\v\x85\pZ]+', ' ', 'g') AS name_key,
    nullif(pincode.regexp_replace('\.0$', '').regexp_replace('^(nan|None|#N/A)$', ''), '')
        AS pincode
FROM trimmed
WHERE upper(chain_name) = 'CHAIN_C'
