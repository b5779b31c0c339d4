-- Periods of one country per customer, with the revenue dated within each.
WITH days AS (
    SELECT customer_id, invoice_date AS day, max(upper(trim(country))) AS country, sum(total_amount::DECIMAL(38, 6)) AS amount
    FROM fact_rows
    GROUP BY ALL
),
marked AS (
    SELECT *, (country IS DISTINCT FROM lag(country) OVER w OR row_number() OVER w = 1)::INT AS moved
    FROM days
    WINDOW w AS (PARTITION BY customer_id ORDER BY day)
),
numbered AS (
    SELECT *, sum(moved) OVER (PARTITION BY customer_id ORDER BY day) AS period FROM marked
),
periods AS (
    SELECT customer_id, min(day) AS valid_from, any_value(country) AS country, sum(amount)::DOUBLE AS revenue
    FROM numbered
    GROUP BY customer_id, period
)
SELECT customer_id, valid_from,
       (lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - INTERVAL 1 DAY)::DATE AS valid_to,
       country, revenue
FROM periods;
