"""Cancelled lines and the sales that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.parsing import (
    is_cancellation,
    parse_customer_id,
    parse_invoice_timestamp,
    parse_price,
    parse_quantity,
)
from tillroll.functions.presence import possible_matches
from tillroll.session import reliable_checkpoint

CANCELLED_KEY = ["invoice_no", "stock_code", "quantity", "cancelled_at", "unit_price", "customer_id"]
_SAME_GOODS = ["customer_id", "stock_code", "unit_price"]


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """Distinct cancelled lines of known customers, with a negative quantity and a price above zero."""
    typed = raw.where(is_cancellation("invoice")).select(
        F.col("invoice").alias("invoice_no"),
        F.col("stockcode").alias("stock_code"),
        parse_quantity("quantity").alias("quantity"),
        "invoicedate",
        parse_price("price").alias("unit_price"),
        parse_customer_id("customer_id").alias("customer_id"),
    )
    valid = typed.where("customer_id is not null and quantity < 0 and unit_price > 0")
    return valid.withColumn("cancelled_at", parse_invoice_timestamp("invoicedate")).select(*CANCELLED_KEY).distinct()


def match_cancellations(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier sale of the same goods that was at least as large.

    Same goods means the same customer, stock code and unit price; of sales at
    the same time the greatest invoice number counts.  Without such a sale its
    columns are null.

    Sales stay one row each: per quantity sold of the same goods, they form one
    timeline with the cancellations of at most as many units, on which each
    cancellation takes the last sale before it.  The latest of these is the answer.
    Cancellations are few, so it is they that are repeated for every quantity.
    """
    cancelled = reliable_checkpoint(cancelled_lines(raw))
    sales = clean.select(*_SAME_GOODS, F.col("quantity").alias("sold"), F.col("invoice_date").alias("at"), F.col("invoice_no").alias("sale"))
    offers = reliable_checkpoint(
        possible_matches(sales, _SAME_GOODS, cancelled).groupBy(*_SAME_GOODS, "sold", "at").agg(F.max("sale").alias("sale"))
    )
    quantities = offers.select(*_SAME_GOODS, "sold").distinct()
    asked = cancelled.join(quantities, _SAME_GOODS).where("sold >= -quantity")
    timeline = offers.unionByName(
        asked.select(*_SAME_GOODS, "sold", F.col("cancelled_at").alias("at"), F.struct("invoice_no", "quantity").alias("cancelled")),
        allowMissingColumns=True,
    )
    before = (
        Window.partitionBy(*_SAME_GOODS, "sold")
        .orderBy("at", F.col("cancelled").isNotNull(), "sale")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last = F.last(F.when(F.col("sale").isNotNull(), F.struct("at", "sale")), ignorenulls=True).over(before)
    matched = timeline.withColumn("found", last).where("cancelled is not null").select(
        "cancelled.*", "stock_code", F.col("at").alias("cancelled_at"), "unit_price", "customer_id", "found"
    )
    # Cancellations without any sale that is large enough are on no timeline.
    latest = matched.unionByName(cancelled, allowMissingColumns=True).groupBy(*CANCELLED_KEY).agg(F.max("found").alias("found"))
    return latest.select(
        *CANCELLED_KEY,
        (F.col("quantity") * F.col("unit_price")).alias("amount"),
        F.col("found.sale").alias("sale_invoice_no"),
        F.col("found.at").alias("sold_at"),
    )
