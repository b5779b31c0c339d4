-- Each stock code's latest non-missing description, greatest text on a tie.
SELECT stock_code, description
FROM fact_rows
QUALIFY row_number() OVER (
    PARTITION BY stock_code
    ORDER BY (description IS NOT NULL AND description NOT IN ('nan', '')) DESC, invoice_date DESC, description DESC
) = 1
