-- Five expanding-window folds per country series: training rows and a test block per fold.
WITH s AS (
    SELECT country, invoice_date AS date FROM fact_rows GROUP BY ALL
), n AS (
    SELECT country, date, row_number() OVER (PARTITION BY country ORDER BY date) AS rn,
           COUNT(*) OVER (PARTITION BY country) AS n
    FROM s
), f AS (
    SELECT n.*, n.n // 6 AS t, fold FROM n, (SELECT unnest(generate_series(1, 5)) AS fold)
)
SELECT country, CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN rn >= n - (5 - fold + 1) * t + 1 THEN 'test' ELSE 'train' END AS role
FROM f
WHERE t > 0 AND rn <= n - (5 - fold) * t
