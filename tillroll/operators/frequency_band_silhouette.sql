-- Exact mean silhouette of the frequency-band segments in the standardised feature space.
WITH f AS (
    SELECT customer_id, CAST(recency AS DOUBLE) AS r, ln(1 + frequency) AS fr, ln(1 + monetary) AS m,
           CASE WHEN frequency >= 10 THEN 3 WHEN frequency >= 4 THEN 2 WHEN frequency >= 2 THEN 1 ELSE 0 END AS cluster
    FROM customer_rfm
), s AS (
    SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(fr) AS mf, stddev_pop(fr) AS sf, avg(m) AS mm, stddev_pop(m) AS sm
    FROM f
), p AS (
    SELECT customer_id, cluster,
           CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0 END AS x,
           CASE WHEN sf > 0 THEN (fr - mf) / sf ELSE 0 END AS y,
           CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0 END AS z
    FROM f, s
), sizes AS (
    SELECT cluster, COUNT(*) AS n FROM p GROUP BY cluster
), d AS (
    SELECT a.customer_id, a.cluster AS own, b.cluster AS other,
           SUM(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS s
    FROM p AS a, p AS b
    GROUP BY ALL
), m AS (
    SELECT d.*, sizes.n, CASE WHEN other = own THEN s / NULLIF(sizes.n - 1, 0) ELSE s / sizes.n END AS md
    FROM d JOIN sizes ON sizes.cluster = d.other
), per AS (
    SELECT customer_id, max(CASE WHEN other = own THEN md END) AS a, min(CASE WHEN other <> own THEN md END) AS b,
           max(CASE WHEN other = own THEN n END) AS own_n
    FROM m GROUP BY customer_id
)
SELECT avg(CASE WHEN own_n <= 1 OR b IS NULL OR (a = 0 AND b = 0) THEN 0 ELSE (b - a) / greatest(a, b) END)
           AS silhouette
FROM per
