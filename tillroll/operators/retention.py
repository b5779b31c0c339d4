"""How customers stay and move over time: monthly cohorts and features as of every quarter's end.

Fact rows are first reduced to one row per customer and month or quarter, so
later windows hold at most the calendar's length per customer, however many
lines one customer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.aggregates import exact_sum

NEW_CUSTOMER = "New"


def _total(amount: str) -> Column:
    """Exact total of amounts that were already summed per customer."""
    return F.sum(F.col(amount).cast("decimal(38,6)"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers and revenue of each first-purchase month, for every month up to the fact's last.

    Months without purchases have a row with zeros.  An empty fact gives no row.
    """
    monthly = fact.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(
        exact_sum("total_amount").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), _total("revenue").cast("double").alias("revenue")
    )
    # One row per pair of months is left, so the latest month can be found in one task.
    sizes = cells.withColumn("last", F.max("month").over(Window.partitionBy())).where("month = cohort_month")
    grid = sizes.select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"),
    )
    active = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.round(F.months_between("month", "cohort_month")).cast("int").alias("month_number"),
        "cohort_size",
        active.alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def quarter_end(date: str | Column) -> Column:
    """Last day of the calendar quarter that holds a date."""
    return F.last_day(F.add_months(F.trunc(date, "quarter"), 2))


def quarterly_rfm(fact: DataFrame, last: dt.date | None) -> DataFrame:
    """Recency, frequency and spend of every customer as of each quarter's end, up to the quarter of ``last``.

    A customer has a row from the quarter of their first line on, whose features
    see only lines up to that quarter's end.  An invoice counts from the quarter
    in which its first line falls.
    """
    quarter = quarter_end("invoice_date").alias("quarter_end")
    spent = fact.groupBy("customer_id", quarter).agg(
        F.max("invoice_date").alias("bought"), exact_sum("total_amount").alias("spent")
    )
    invoices = (
        fact.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("invoice_date"))
        .groupBy("customer_id", quarter).agg(F.count(F.lit(1)).alias("invoices"))
    )
    quarters = F.sequence(F.trunc("first", "quarter"), F.lit(last).cast("date"), F.expr("interval 3 months"))
    calendar = spent.groupBy("customer_id").agg(F.min("bought").alias("first")).select(
        "customer_id", F.explode(quarters).alias("start")
    ).select("customer_id", quarter_end("start").alias("quarter_end"))
    so_far = Window.partitionBy("customer_id").orderBy("quarter_end").rowsBetween(Window.unboundedPreceding, 0)
    keys = ["customer_id", "quarter_end"]
    return calendar.join(spent, keys, "left").join(invoices, keys, "left").select(
        *keys,
        F.datediff("quarter_end", F.max("bought").over(so_far)).cast("int").alias("recency"),
        F.sum("invoices").over(so_far).alias("frequency"),
        _total("spent").over(so_far).cast("double").alias("monetary"),
    )


def segment_moves(labelled: DataFrame) -> DataFrame:
    """Customers per quarter, label one quarter earlier (``New`` without one) and label now.

    ``labelled`` has ``customer_id``, ``quarter_end`` and ``segment_label``, without gaps per customer.
    """
    before = F.lag("segment_label").over(Window.partitionBy("customer_id").orderBy("quarter_end"))
    return (
        labelled.withColumn("from_label", F.coalesce(before, F.lit(NEW_CUSTOMER)))
        .groupBy("quarter_end", "from_label", F.col("segment_label").alias("to_label"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
