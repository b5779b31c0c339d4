"""Customer and daily marts built from fact rows.

Each mart is one grouped aggregation.  Distinct counts are planned by Spark as
a two-level aggregation (first on the group and the counted value, then on the
group), so a customer holding a large share of all lines is spread over many
tasks before its final row is formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggregates import exact_sum


def _as_date(value: str | dt.date | Column | None) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def customer_rfm(fact: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Last purchase date, distinct invoices, total spend and days since the last purchase, per customer.

    ``as_of`` defaults to today; recency is whole days from the last purchase to it.
    """
    summary = fact.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.countDistinct("invoice_no").alias("frequency"),
        exact_sum("total_amount").alias("monetary"),
    )
    return summary.select(
        F.col("customer_id").cast("bigint"),
        "last_purchase_date",
        F.col("frequency").cast("bigint"),
        "monetary",
        F.datediff(_as_date(as_of), F.col("last_purchase_date")).cast("int").alias("recency"),
    )


def daily_sales(fact: DataFrame, keys: list[str] | None = None, ordered: bool = True) -> DataFrame:
    """Revenue and distinct invoices per day with sales (per key), in key and date order.

    ``ordered=False`` skips the final sort when the result feeds further operators.
    """
    keys = list(keys or [])
    out = fact.groupBy(*keys, F.col("invoice_date").alias("date")).agg(
        exact_sum("total_amount").alias("revenue"),
        F.countDistinct("invoice_no").alias("orders"),
    )
    out = out.select(*keys, "date", "revenue", F.col("orders").cast("bigint"))
    return out.orderBy(*keys, "date") if ordered else out


def daily_kpis(fact: DataFrame, keys: list[str] | None = None, approximate: bool = False, lg_k: int = 12) -> DataFrame:
    """Daily revenue, orders, units, distinct customers and average order value.

    With ``approximate`` the two distinct counts are HyperLogLog sketch
    estimates (Apache DataSketches, ``2**lg_k`` registers): one small sketch per
    day and task instead of a shuffle of every (day, invoice) and (day,
    customer) pair.  Small daily counts are kept as exact lists of hashed
    values, so they are practically exact; large ones have a relative standard
    error of 1.04 / sqrt(2**lg_k), 1.6% at the default.
    """
    keys = list(keys or [])
    if approximate:
        orders = F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", lg_k))
        customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
    else:
        orders = F.countDistinct("invoice_no")
        customers = F.countDistinct("customer_id")
    out = fact.groupBy(*keys, F.col("invoice_date").alias("date")).agg(
        exact_sum("total_amount").alias("revenue"),
        orders.cast("bigint").alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        customers.cast("bigint").alias("customers"),
    )
    return out.select(
        *keys,
        "date",
        "revenue",
        "orders",
        "units",
        "customers",
        F.try_divide(F.col("revenue"), F.col("orders").cast("double")).alias("avg_order_value"),
    ).orderBy(*keys, "date")


def last_fact_date(fact: DataFrame):
    """The latest invoice date of the fact (one aggregate value)."""
    return fact.agg(F.max("invoice_date")).first()[0]


def product_daily_units(fact: DataFrame, since: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Units per stock code and calendar day, zero-filled from the code's first sale to the fact's last day.

    With ``since``, only days from that date on are produced (a code's series
    still starts no earlier than its first sale), for consumers that need the
    recent part of every series.

    The calendar of each code is generated from two dates, then joined to the
    sparse daily sums on (stock_code, date): both sides are partitioned by
    stock code, and the dense side grows only with codes times days.
    """
    sparse = fact.groupBy("stock_code", F.col("invoice_date").alias("date")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units")
    )
    last = last if last is not None else last_fact_date(fact)
    if last is None:
        return sparse.limit(0)
    spans = sparse.groupBy("stock_code").agg(F.min("date").alias("first_date"))
    start = F.col("first_date") if since is None else F.greatest("first_date", F.lit(since))
    calendar = spans.select(
        "stock_code", F.explode(F.sequence(start, F.lit(last).cast("date"))).alias("date")
    )
    if since is not None:
        sparse = sparse.where(F.col("date") >= F.lit(since))
    return (
        calendar.join(sparse, ["stock_code", "date"], "left")
        .select("stock_code", "date", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    )
