-- Raw lines that cleaning drops, with the first rule each fails.
SELECT export_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, reason
FROM line_reasons
WHERE reason <> 'kept'
