-- Revenue and distinct invoices per day with sales.
SELECT invoice_date AS date,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS orders
FROM fact_rows
GROUP BY invoice_date
ORDER BY date
