-- Every calendar day of the fact's date range with its calendar attributes.
SELECT CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week
FROM (SELECT unnest(generate_series(CAST(MIN(invoice_date) AS TIMESTAMP), CAST(MAX(invoice_date) AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS d
      FROM fact_rows)
