-- Revenue of the previous one to seven rows of each country series.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
)
SELECT country, date, revenue,
       lag(revenue, 1) OVER w AS lag_1, lag(revenue, 2) OVER w AS lag_2, lag(revenue, 3) OVER w AS lag_3,
       lag(revenue, 4) OVER w AS lag_4, lag(revenue, 5) OVER w AS lag_5, lag(revenue, 6) OVER w AS lag_6,
       lag(revenue, 7) OVER w AS lag_7
FROM s
WINDOW w AS (PARTITION BY country ORDER BY date)
