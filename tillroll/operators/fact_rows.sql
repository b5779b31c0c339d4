-- Fact rows: clean lines with the invoice date as a date and quantity as an int.
SELECT
    invoice_no,
    CAST(invoice_date AS DATE) AS invoice_date,
    stock_code,
    description,
    CAST(quantity AS INTEGER) AS quantity,
    unit_price,
    customer_id,
    country,
    total_amount
FROM clean_lines
