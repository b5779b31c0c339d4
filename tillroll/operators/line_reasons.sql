-- Every raw invoice line with the first cleaning rule it fails, or 'kept'.
SELECT
    export_id, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
    CASE
        WHEN TRY_CAST(customer_id AS DECIMAL(38, 18)) IS NULL THEN 'no_customer'
        WHEN COALESCE(starts_with(invoice, 'C'), false) THEN 'cancelled'
        WHEN NOT COALESCE(TRY_CAST(quantity AS BIGINT) > 0, false) THEN 'bad_quantity'
        WHEN NOT COALESCE(isfinite(TRY_CAST(price AS DOUBLE)) AND TRY_CAST(price AS DOUBLE) > 0, false) THEN 'bad_price'
        ELSE 'kept'
    END AS reason
FROM invoice_lines
