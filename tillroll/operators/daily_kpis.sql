-- Daily revenue, orders, units, distinct customers and average order value.
SELECT invoice_date AS date,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) / COUNT(DISTINCT invoice_no) AS avg_order_value
FROM fact_rows
GROUP BY invoice_date
ORDER BY date
