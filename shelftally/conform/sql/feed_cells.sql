-- The trimmed cells of all three feeds under the combined column names, with blanks as null.
WITH raw AS (
    SELECT
        src_row, report_month, received_at, 'CHAIN_A' AS account_name,
        cells[list_position(sheet_header, 'c_br_code')].replace('.0', '') AS store_code,
        cells[list_position(sheet_header, 'c_name')] AS store_name,
        NULL AS pincode,
        cells[list_position(sheet_header, 'State')] AS state,
        cells[list_position(sheet_header, 'City')] AS city,
        cells[list_position(sheet_header, 'c_item_code')] AS product_code,
        cells[[i FOR i IN range(1, len(sheet_header) + 1) IF sheet_header[i] = 'c_name'][2]]
            AS product_name,
        cells[list_position(sheet_header, 'item_category_class_name')] AS category,
        cells[list_position(sheet_header, 'c_mfac_name')] AS manufacturer_name,
        cells[list_position(sheet_header, 'n_bal_qty')] AS stock_qty,
        cells[list_position(sheet_header, 'n_pur_amt')] AS stock_cost_value,
        cells[list_position(sheet_header, 'n_mrp_amt')] AS stock_mrp_value
    FROM feed_a
    UNION ALL
    SELECT
        src_row, report_month, received_at, 'CHAIN_B', storeid, storename, pincode, state, city,
        productid, productname, auditform, manufacturername,
        availableqty, cost_value_e_tax, mrp_value
    FROM feed_b
    UNION ALL
    SELECT
        src_row, report_month, received_at, 'CHAIN_C', replace(brcode, '.0', ''), brname,
        NULL, NULL, NULL, replace(i_code, '.0', ''), i_name,
        CASE
            WHEN list_contains(sheet_header, 'Category') THEN category
            WHEN list_contains(sheet_header, 'Cat_Class_Name') THEN cat_class_name
        END,
        CASE
            WHEN list_contains(sheet_header, 'Manufacturer_Name') THEN manufacturer_name
            WHEN list_contains(sheet_header, 'MFG_GR_name') THEN mfg_gr_name
        END,
        stkqty, stkvalue, NULL
    FROM feed_c
)
SELECT
    src_row, report_month, received_at,
    nullif(regexp_replace(
        COLUMNS(* EXCLUDE (src_row, report_month, received_at)),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ), '')
FROM raw
