-- The fact table after incremental loads of every known export.
SELECT invoice_no, CAST(invoice_date AS DATE) AS invoice_date, stock_code, description,
       CAST(quantity AS INTEGER) AS quantity, unit_price, customer_id, country, total_amount
FROM clean_lines
WHERE export_id IN (SELECT export_id FROM line_exports)
