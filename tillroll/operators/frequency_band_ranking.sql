-- Scaled profile means, score, rank and label of the frequency-band segments.
WITH banded AS (
    SELECT CASE WHEN frequency >= 10 THEN 3 WHEN frequency >= 4 THEN 2 WHEN frequency >= 2 THEN 1 ELSE 0 END AS segment,
           CAST(recency AS DOUBLE) AS recency, ln(1 + frequency) AS frequency, ln(1 + monetary) AS monetary
    FROM customer_rfm
), profile AS (
    SELECT segment, avg(recency) AS recency, avg(frequency) AS frequency, avg(monetary) AS monetary
    FROM banded GROUP BY segment
), scaled AS (
    SELECT segment,
           CASE WHEN max(recency) OVER () = min(recency) OVER () THEN 0
                ELSE (recency - min(recency) OVER ()) / (max(recency) OVER () - min(recency) OVER ()) END AS recency,
           CASE WHEN max(frequency) OVER () = min(frequency) OVER () THEN 0
                ELSE (frequency - min(frequency) OVER ()) / (max(frequency) OVER () - min(frequency) OVER ()) END AS frequency,
           CASE WHEN max(monetary) OVER () = min(monetary) OVER () THEN 0
                ELSE (monetary - min(monetary) OVER ()) / (max(monetary) OVER () - min(monetary) OVER ()) END AS monetary
    FROM profile
), ranked AS (
    SELECT *, frequency + monetary - recency AS score,
           CAST(row_number() OVER (ORDER BY frequency + monetary - recency DESC, segment) AS INTEGER) AS rank
    FROM scaled
)
SELECT CAST(segment AS INTEGER) AS segment, recency, frequency, monetary, score, rank,
       CASE WHEN rank <= 4
            THEN ['High Value Customers', 'Loyal Customers', 'At Risk Customers', 'Low Value Customers'][rank]
            ELSE 'Segment ' || CAST(rank AS VARCHAR) END AS segment_label
FROM ranked
