-- Typed clean lines: the raw lines that pass every cleaning rule.
SELECT
    COALESCE(invoice, 'nan') AS invoice_no,
    stockcode AS stock_code,
    COALESCE(regexp_replace(description, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'nan') AS description,
    TRY_CAST(quantity AS BIGINT) AS quantity,
    CAST(strptime(invoicedate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date,
    TRY_CAST(price AS DOUBLE) AS unit_price,
    CAST(trunc(TRY_CAST(customer_id AS DECIMAL(38, 18))) AS BIGINT) AS customer_id,
    COALESCE(country, 'nan') AS country,
    TRY_CAST(quantity AS BIGINT) * TRY_CAST(price AS DOUBLE) AS total_amount,
    export_id
FROM line_reasons
WHERE reason = 'kept'
