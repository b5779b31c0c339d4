-- Trailing 7- and 28-row mean, sample deviation, minimum and maximum of revenue, current row excluded.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
)
SELECT country, date,
       avg(revenue) OVER w7 AS mean_7, stddev_samp(revenue) OVER w7 AS std_7,
       min(revenue) OVER w7 AS min_7, max(revenue) OVER w7 AS max_7,
       avg(revenue) OVER w28 AS mean_28, stddev_samp(revenue) OVER w28 AS std_28,
       min(revenue) OVER w28 AS min_28, max(revenue) OVER w28 AS max_28
FROM s
WINDOW w7 AS (PARTITION BY country ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY country ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
