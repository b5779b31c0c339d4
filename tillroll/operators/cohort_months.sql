-- Active customers and revenue per first-purchase month and month since, months without purchases included.
WITH firsts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS cohort_month FROM fact_rows GROUP BY 1
),
cohort_lines AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date) AS month_number, customer_id, total_amount
    FROM fact_rows JOIN firsts USING (customer_id)
),
cells AS (
    SELECT cohort_month, COUNT(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT MAX(invoice_date) FROM fact_rows)))) AS month_number
    FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(month_number AS INTEGER) AS month_number, cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers,
       COUNT(DISTINCT customer_id) / cohort_size AS retention,
       COALESCE(CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE), 0) AS revenue
FROM cells LEFT JOIN cohort_lines USING (cohort_month, month_number)
GROUP BY cohort_month, month_number, cohort_size
