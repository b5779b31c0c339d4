-- Customers per frequency-band segment, largest first.
SELECT CAST(CASE WHEN frequency >= 10 THEN 3 WHEN frequency >= 4 THEN 2 WHEN frequency >= 2 THEN 1 ELSE 0 END AS INTEGER)
           AS segment,
       CAST(COUNT(*) AS BIGINT) AS count
FROM customer_rfm
GROUP BY 1
ORDER BY count DESC, segment
