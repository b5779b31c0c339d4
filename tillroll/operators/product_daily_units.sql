-- Units per stock code and day, zero-filled from the code's first sale to the fact's last day.
WITH sparse AS (
    SELECT stock_code, invoice_date AS date, SUM(quantity) AS units FROM fact_rows GROUP BY ALL
), spans AS (
    SELECT stock_code, MIN(date) AS first_date FROM sparse GROUP BY ALL
), calendar AS (
    SELECT stock_code,
           CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP),
                                       (SELECT CAST(MAX(invoice_date) AS TIMESTAMP) FROM fact_rows),
                                       INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
)
SELECT c.stock_code, c.date, CAST(COALESCE(s.units, 0) AS BIGINT) AS units
FROM calendar AS c
LEFT JOIN sparse AS s USING (stock_code, date)
