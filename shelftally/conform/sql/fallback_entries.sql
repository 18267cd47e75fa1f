-- The fallback list's entries with their keys.
WITH trimmed AS (
    SELECT
        src_row,
        nullif(regexp_replace(
            regexp_replace(
                COLUMNS(* EXCLUDE (src_row)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
            ),
            '^(#N/A|#N/A N/A|#NA|N/A|n/a|NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN))$', ''
        ), '')
    FROM store_fallback
)
SELECT
    src_row,
    store_code.regexp_replace('\.0$', '').ltrim('0').regexp_replace('^$', '0') AS code_key,
    nullif(regexp_replace(pincode, '\.0$', ''), '') AS pincode,
    state,
    district AS city
FROM trimmed
