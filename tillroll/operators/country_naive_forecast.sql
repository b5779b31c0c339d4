-- Last revenue of each country repeated over the next 30 days.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
), last AS (
    SELECT country, MAX(date) AS last_date, arg_max(revenue, date) AS value FROM s GROUP BY country
)
SELECT country, CAST(step AS INTEGER) AS step, CAST(last_date + step AS DATE) AS date, value AS yhat
FROM last, (SELECT CAST(unnest(generate_series(1, 30)) AS INTEGER) AS step)
