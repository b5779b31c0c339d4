-- Recency, frequency and monetary value per customer as of 2025-01-01.
SELECT customer_id,
       MAX(invoice_date) AS last_purchase_date,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS monetary,
       CAST(date_diff('day', MAX(invoice_date), DATE '2025-01-01') AS INTEGER) AS recency
FROM fact_rows
GROUP BY customer_id
