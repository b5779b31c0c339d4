-- Row number per country series and its split: the first floor(0.8 n) rows train, the rest test.
WITH s AS (
    SELECT country, invoice_date AS date FROM fact_rows GROUP BY ALL
), n AS (
    SELECT country, date, row_number() OVER (PARTITION BY country ORDER BY date) AS rn,
           COUNT(*) OVER (PARTITION BY country) AS n
    FROM s
)
SELECT country, date, CAST(rn AS INTEGER) AS row_number,
       CASE WHEN rn <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split
FROM n
