-- Null or repeated keys of the three dimensions built from the fact.
WITH dim_customer AS (
    SELECT customer_id FROM fact_rows GROUP BY customer_id
), dim_product AS (
    SELECT stock_code FROM fact_rows GROUP BY stock_code
), dim_date AS (
    SELECT unnest(generate_series(CAST(MIN(invoice_date) AS TIMESTAMP), CAST(MAX(invoice_date) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS date
    FROM fact_rows
)
SELECT 'dim_customer' AS dimension, CAST(customer_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM dim_customer GROUP BY 2 HAVING key_value IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_product', stock_code, CAST(COUNT(*) AS BIGINT)
FROM dim_product GROUP BY 2 HAVING stock_code IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'dim_date', CAST(CAST(date AS DATE) AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM dim_date GROUP BY 2 HAVING COUNT(*) > 1
