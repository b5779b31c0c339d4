-- Stock codes of the fact missing from the catalogue, with lines and revenue.
SELECT stock_code, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM fact_rows AS f
WHERE NOT EXISTS (SELECT 1 FROM product_master AS p WHERE p.stock_code = f.stock_code)
GROUP BY stock_code
