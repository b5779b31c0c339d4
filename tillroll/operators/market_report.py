"""Monthly sales per market, in SQL over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.warehouse import FACT_COLUMNS
from tillroll.sources.warehouse import Warehouse

STAR_SCHEMA = ["fact_sales", "dim_customer", "dim_product", "dim_date"]

#: Revenue, orders, customers and best-selling product per month and customer's country.
MARKET_REPORT = """
WITH sold AS (
    SELECT make_date(d.year, d.month, 1) AS month, c.country, f.stock_code, f.invoice_no, f.customer_id, f.quantity,
           f.total_amount
    FROM fact_sales f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_date d ON f.invoice_date = d.date
),
totals AS (
    SELECT month, country, CAST(sum(CAST(total_amount AS DECIMAL(28, 6))) AS DOUBLE) AS revenue,
           count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
    FROM sold GROUP BY month, country
),
products AS (
    SELECT month, country, stock_code, sum(quantity) AS units FROM sold GROUP BY month, country, stock_code
),
top_products AS (
    SELECT month, country, min(struct(-units AS fewer, stock_code)).stock_code AS stock_code
    FROM products GROUP BY month, country
)
SELECT t.month, t.country, t.revenue, t.orders, t.customers, p.description AS top_product
FROM totals t
JOIN top_products b ON t.month = b.month AND t.country = b.country
JOIN dim_product p ON b.stock_code = p.stock_code
"""


def monthly_market_report(wh: Warehouse) -> DataFrame:
    """Register the stored fact and dimensions under their own names and report from them.

    The names stay registered in the session, for further SQL.
    """
    wh.register_views(STAR_SCHEMA, {"fact_sales": FACT_COLUMNS})
    return wh.spark.sql(MARKET_REPORT)
