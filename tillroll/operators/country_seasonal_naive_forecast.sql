-- Last seven rows of each country repeated, oldest first, over the next 30 days.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
), season AS (
    SELECT country, date, revenue, row_number() OVER (PARTITION BY country ORDER BY date DESC) AS back
    FROM s QUALIFY back <= 7
), sizes AS (
    SELECT country, COUNT(*) AS p, MAX(date) AS last_date FROM season GROUP BY country
)
SELECT z.country, CAST(step AS INTEGER) AS step, CAST(z.last_date + step AS DATE) AS date, se.revenue AS yhat
FROM sizes AS z, (SELECT CAST(unnest(generate_series(1, 30)) AS INTEGER) AS step)
JOIN season AS se ON se.country = z.country AND z.p - se.back + 1 = ((step - 1) % z.p) + 1
