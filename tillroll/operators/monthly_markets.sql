-- Revenue, orders, customers and best-selling product per month and customer's latest country.
WITH markets AS (
    SELECT customer_id, country
    FROM fact_rows
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, country DESC) = 1
),
names AS (
    SELECT stock_code, description
    FROM fact_rows
    QUALIFY row_number() OVER (
        PARTITION BY stock_code
        ORDER BY (description IS NOT NULL AND description NOT IN ('nan', '')) DESC, invoice_date DESC, description DESC
    ) = 1
),
sold AS (
    SELECT CAST(date_trunc('month', f.invoice_date) AS DATE) AS month, m.country, f.* EXCLUDE (country)
    FROM fact_rows f JOIN markets m USING (customer_id)
),
best AS (
    SELECT month, country, stock_code
    FROM sold GROUP BY month, country, stock_code
    QUALIFY row_number() OVER (PARTITION BY month, country ORDER BY SUM(quantity) DESC, stock_code) = 1
)
SELECT s.month, s.country, CAST(SUM(CAST(s.total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT s.invoice_no) AS orders, COUNT(DISTINCT s.customer_id) AS customers, ANY_VALUE(n.description) AS top_product
FROM sold s JOIN best b USING (month, country) JOIN names n ON n.stock_code = b.stock_code
GROUP BY s.month, s.country
