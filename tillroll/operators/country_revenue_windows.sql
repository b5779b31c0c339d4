-- Seven-row revenue windows, oldest first, with the following revenue as target.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
)
SELECT country, date,
       [lag(revenue, 7) OVER w, lag(revenue, 6) OVER w, lag(revenue, 5) OVER w, lag(revenue, 4) OVER w,
        lag(revenue, 3) OVER w, lag(revenue, 2) OVER w, lag(revenue, 1) OVER w] AS "window",
       revenue AS target
FROM s
WINDOW w AS (PARTITION BY country ORDER BY date)
QUALIFY row_number() OVER w > 7
