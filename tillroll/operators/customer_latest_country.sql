-- Each customer's country on its latest invoice date, greatest text on a tie.
SELECT customer_id, country
FROM fact_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, country DESC) = 1
