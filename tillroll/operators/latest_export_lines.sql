-- Fact rows keeping, per invoice number other than 'nan', only the lines of its latest export.
SELECT invoice_no, CAST(invoice_date AS DATE) AS invoice_date, stock_code, description,
       CAST(quantity AS INTEGER) AS quantity, unit_price, customer_id, country, total_amount
FROM clean_lines AS c
JOIN line_exports AS e USING (export_id)
QUALIFY invoice_no = 'nan' OR e.exported_at = MAX(e.exported_at) OVER (PARTITION BY invoice_no)
