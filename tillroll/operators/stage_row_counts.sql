-- Row and column counts of raw lines, clean lines and fact rows.
SELECT 'raw' AS stage, CAST(COUNT(*) AS BIGINT) AS "rows", CAST(9 AS INTEGER) AS "columns" FROM invoice_lines
UNION ALL
SELECT 'clean', CAST(COUNT(*) AS BIGINT), CAST(10 AS INTEGER) FROM clean_lines
UNION ALL
SELECT 'fact', CAST(COUNT(*) AS BIGINT), CAST(9 AS INTEGER) FROM fact_rows
