-- Distinct cancelled lines, each with the latest earlier sale of the same goods that was at least as large.
WITH cancelled AS (
    SELECT DISTINCT invoice AS invoice_no, stockcode AS stock_code, TRY_CAST(quantity AS BIGINT) AS quantity,
           CAST(strptime(invoicedate, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS cancelled_at,
           TRY_CAST(price AS DOUBLE) AS unit_price,
           CAST(trunc(TRY_CAST(customer_id AS DECIMAL(38, 18))) AS BIGINT) AS customer_id
    FROM invoice_lines
    WHERE starts_with(invoice, 'C') AND TRY_CAST(customer_id AS DECIMAL(38, 18)) IS NOT NULL
      AND TRY_CAST(quantity AS BIGINT) < 0 AND isfinite(TRY_CAST(price AS DOUBLE)) AND TRY_CAST(price AS DOUBLE) > 0
)
SELECT c.invoice_no, c.stock_code, c.quantity, c.cancelled_at, c.unit_price, c.customer_id,
       c.quantity * c.unit_price AS amount, s.invoice_no AS sale_invoice_no, s.invoice_date AS sold_at
FROM cancelled c
LEFT JOIN clean_lines s
    ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.unit_price = c.unit_price
   AND s.quantity >= -c.quantity AND s.invoice_date <= c.cancelled_at
QUALIFY row_number() OVER (
    PARTITION BY c.invoice_no, c.stock_code, c.quantity, c.cancelled_at, c.unit_price, c.customer_id
    ORDER BY s.invoice_date DESC NULLS LAST, s.invoice_no DESC
) = 1
