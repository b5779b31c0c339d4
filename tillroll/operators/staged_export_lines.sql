-- Raw lines of known exports with the export's file name and time.
SELECT l.export_id, l.invoice, l.stockcode, l.description, l.quantity, l.invoicedate, l.price, l.customer_id,
       l.country, e.file_name, e.exported_at
FROM invoice_lines AS l
JOIN line_exports AS e USING (export_id)
