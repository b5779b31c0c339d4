-- Customer features as of 2024-06-30, churned when no line falls in the 90 days after it.
WITH before AS (
    SELECT * FROM fact_rows WHERE invoice_date <= DATE '2024-06-30'
), f AS (
    SELECT customer_id,
           CAST(date_diff('day', MAX(invoice_date), DATE '2024-06-30') AS INTEGER) AS recency,
           CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS frequency,
           CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS monetary
    FROM before GROUP BY customer_id
), b AS (
    SELECT DISTINCT customer_id FROM fact_rows
    WHERE invoice_date > DATE '2024-06-30' AND invoice_date <= DATE '2024-09-28'
)
SELECT f.customer_id, f.recency, f.frequency, f.monetary,
       CAST(CASE WHEN b.customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM f LEFT JOIN b USING (customer_id)
