SELECT
    workbook_id, file_name, file_kind, report_month,
    min(workbook_id) OVER (PARTITION BY file_bytes) AS original_id
FROM workbooks
QUALIFY workbook_id <> original_id
