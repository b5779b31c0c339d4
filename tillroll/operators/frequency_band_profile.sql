-- Profile of the frequency-band segments (1, 2-3, 4-9, 10+ invoices) with labels by score rank.
WITH banded AS (
    SELECT CASE WHEN frequency >= 10 THEN 3 WHEN frequency >= 4 THEN 2 WHEN frequency >= 2 THEN 1 ELSE 0 END AS segment,
           CAST(recency AS DOUBLE) AS recency, ln(1 + frequency) AS frequency, ln(1 + monetary) AS monetary
    FROM customer_rfm
), profile AS (
    SELECT segment, avg(recency) AS recency, avg(frequency) AS frequency, avg(monetary) AS monetary,
           CAST(COUNT(*) AS BIGINT) AS num_customers
    FROM banded GROUP BY segment
), scaled AS (
    SELECT segment,
           CASE WHEN max(recency) OVER () = min(recency) OVER () THEN 0
                ELSE (recency - min(recency) OVER ()) / (max(recency) OVER () - min(recency) OVER ()) END AS r,
           CASE WHEN max(frequency) OVER () = min(frequency) OVER () THEN 0
                ELSE (frequency - min(frequency) OVER ()) / (max(frequency) OVER () - min(frequency) OVER ()) END AS f,
           CASE WHEN max(monetary) OVER () = min(monetary) OVER () THEN 0
                ELSE (monetary - min(monetary) OVER ()) / (max(monetary) OVER () - min(monetary) OVER ()) END AS m
    FROM profile
), ranked AS (
    SELECT segment, row_number() OVER (ORDER BY f + m - r DESC, segment) AS rank FROM scaled
)
SELECT CAST(p.segment AS INTEGER) AS segment, p.recency, p.frequency, p.monetary, p.num_customers,
       CASE WHEN rank <= 4
            THEN ['High Value Customers', 'Loyal Customers', 'At Risk Customers', 'Low Value Customers'][rank]
            ELSE 'Segment ' || CAST(rank AS VARCHAR) END AS segment_label
FROM profile AS p JOIN ranked USING (segment)
