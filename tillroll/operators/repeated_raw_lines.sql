-- Raw lines occurring more than once in one export.
SELECT export_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING COUNT(*) >= 2
