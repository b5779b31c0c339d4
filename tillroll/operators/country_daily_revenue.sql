-- Revenue and distinct invoices per country text and day with sales.
SELECT country, invoice_date AS date,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS orders
FROM fact_rows
GROUP BY country, invoice_date
