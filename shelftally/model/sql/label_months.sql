-- The month that each label of the history or of a feed names; null if it is unreadable.
WITH labels AS (
    SELECT
        report_month,
        regexp_extract(report_month, '^[\s\v\x85\pZ]*([A-Za-z]+ [0-9]{4})[\s\v\x85\pZ]*$', 1)
            AS bare
    FROM (
        SELECT report_month FROM stock_history
        UNION SELECT report_month FROM feed_a
        UNION SELECT report_month FROM feed_b
        UNION SELECT report_month FROM feed_c
    )
)
SELECT report_month, try_strptime(bare, ['%B %Y', '%b %Y'])::DATE AS month_date
FROM labels
