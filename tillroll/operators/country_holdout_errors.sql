-- RMSE, MAE and MAPE of seasonal naive forecasts of each country's last 30 calendar days.
WITH s AS (
    SELECT country, invoice_date AS date, CAST(SUM(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
    FROM fact_rows GROUP BY ALL
), marked AS (
    SELECT s.*, date > MAX(date) OVER (PARTITION BY country) - 30 AS held FROM s
), season AS (
    SELECT country, date, revenue, row_number() OVER (PARTITION BY country ORDER BY date DESC) AS back
    FROM marked WHERE NOT held QUALIFY back <= 7
), sizes AS (
    SELECT country, COUNT(*) AS p, MAX(date) AS last_date FROM season GROUP BY country
), fc AS (
    SELECT z.country, CAST(z.last_date + step AS DATE) AS date, se.revenue AS yhat
    FROM sizes AS z, (SELECT CAST(unnest(generate_series(1, 30)) AS INTEGER) AS step)
    JOIN season AS se ON se.country = z.country AND z.p - se.back + 1 = ((step - 1) % z.p) + 1
), pairs AS (
    SELECT m.country, m.revenue AS y, fc.yhat FROM marked AS m JOIN fc USING (country, date) WHERE m.held
)
SELECT country, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) END) AS mape, CAST(COUNT(*) AS BIGINT) AS n
FROM pairs GROUP BY country
