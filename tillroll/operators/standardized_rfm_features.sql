-- z-scores of recency, ln(1 + frequency) and ln(1 + monetary) per customer (population deviation; constant gives 0).
WITH f AS (
    SELECT customer_id, CAST(recency AS DOUBLE) AS r, ln(1 + frequency) AS fr, ln(1 + monetary) AS m
    FROM customer_rfm
), s AS (
    SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(fr) AS mf, stddev_pop(fr) AS sf, avg(m) AS mm, stddev_pop(m) AS sm
    FROM f
)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0 END AS z_recency,
       CASE WHEN sf > 0 THEN (fr - mf) / sf ELSE 0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0 END AS z_monetary
FROM f, s
