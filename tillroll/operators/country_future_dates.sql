-- Observed dates of each country plus the next 30 calendar days.
WITH s AS (
    SELECT country, invoice_date AS date FROM fact_rows GROUP BY ALL
)
SELECT country, date, false AS is_future FROM s
UNION ALL
SELECT country, CAST(MAX(date) + step AS DATE), true
FROM s, (SELECT CAST(unnest(generate_series(1, 30)) AS INTEGER) AS step)
GROUP BY country, step
