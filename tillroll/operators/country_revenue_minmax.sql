-- Revenue scaled with each country's training minimum and range (range 0 taken as 1); of all rows where none is for training.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date) AS rn,
           COUNT(*) OVER (PARTITION BY country) AS n
    FROM s
), fit AS (
    SELECT *, MIN(CASE WHEN rn <= greatest((n * 4) // 5, 1) THEN revenue END) OVER (PARTITION BY country) AS lo,
              MAX(CASE WHEN rn <= greatest((n * 4) // 5, 1) THEN revenue END) OVER (PARTITION BY country) AS hi
    FROM n
)
SELECT country, date, (revenue - lo) / (CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END) AS scaled, lo,
       CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS "range"
FROM fit
