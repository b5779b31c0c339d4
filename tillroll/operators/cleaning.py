"""Cleaning of raw invoice lines, with the audits that account for every dropped line.

A raw line is kept when it passes four rules, checked in this order:

1. ``no_customer``: the customer cell is a number (null, empty or other text fails);
2. ``cancelled``: the invoice text does not begin with an upper-case ``C``
   (no trimming; a missing invoice passes);
3. ``bad_quantity``: the quantity is an integer above zero;
4. ``bad_price``: the price is a finite number above zero.

Every rule is a column expression, so classification, cleaning and the audits
are narrow transformations of one scan; only the audits' aggregates shuffle.
Exact repeats of a line are kept: they are real rows of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    invoice_day,
    is_cancellation,
    parse_customer_id,
    parse_invoice_timestamp,
    parse_price,
    parse_quantity,
    strip_unicode,
    text_or_null_text,
)
from tillroll.functions.presence import possible_matches
from tillroll.sources.tables import RAW_COLUMNS

# Reasons a raw line is set aside, in the order the rules are checked.
REJECT_REASONS = ["no_customer", "cancelled", "bad_quantity", "bad_price"]
KEPT = "kept"

CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "total_amount",
    "export_id",
]


def _rule_failures(raw: DataFrame) -> DataFrame:
    """Raw lines with their parsed values and the first failed rule (null when kept)."""
    customer = parse_customer_id("customer_id")
    quantity = parse_quantity("quantity")
    price = parse_price("price")
    reason = (
        F.when(customer.isNull(), F.lit("no_customer"))
        .when(is_cancellation("invoice"), F.lit("cancelled"))
        .when(F.coalesce(quantity <= 0, F.lit(True)), F.lit("bad_quantity"))
        .when(F.coalesce(price <= 0, F.lit(True)), F.lit("bad_price"))
    )
    return raw.withColumns(
        {
            "_customer": customer,
            "_quantity": quantity,
            "_price": price,
            "reason": reason,
        }
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: its first failed rule, or ``kept``."""
    return _rule_failures(raw).select(*RAW_COLUMNS, F.coalesce("reason", F.lit(KEPT)).alias("reason"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed clean lines of the raw lines that pass every rule.

    A kept line whose invoice time is not in the export format fails the job.
    """
    # A line with a null customer, quantity or price fails a rule; said plainly, the scan can skip it.
    filled = raw.where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
    kept = _rule_failures(filled).where(F.col("reason").isNull())
    return kept.select(
        text_or_null_text("invoice").alias("invoice_no"),
        F.col("stockcode").alias("stock_code"),
        text_or_null_text(strip_unicode("description")).alias("description"),
        F.col("_quantity").alias("quantity"),
        parse_invoice_timestamp("invoicedate").alias("invoice_date"),
        F.col("_price").alias("unit_price"),
        F.col("_customer").alias("customer_id"),
        text_or_null_text("country").alias("country"),
        (F.col("_quantity") * F.col("_price")).alias("total_amount"),
        F.col("export_id"),
    )


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, unchanged, with the first rule each fails."""
    return _rule_failures(raw).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Number of raw lines per first failed rule, plus the lines kept: five rows.

    One global aggregation with a partial count per task; rules with no line
    still get a row with zero.
    """
    classified = classify_lines(raw)
    reasons = [*REJECT_REASONS, KEPT]
    counts = classified.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    stacked = ", ".join(f"'{r}', `{r}`" for r in reasons)
    return counts.selectExpr(f"stack({len(reasons)}, {stacked}) as (reason, lines)").select(
        "reason", F.col("lines").cast("bigint")
    )


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Distinct raw lines (all nine cells, nulls equal) that occur at least twice, with their copies.

    Hashes of lines are counted first, so that only lines whose hash repeats are shuffled with their cells.
    """
    hashed = raw.withColumn("_line", F.xxhash64(*RAW_COLUMNS))
    repeated = hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("_lines")).where("_lines >= 2")
    return (
        possible_matches(hashed, ["_line"], repeated)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_lines_report(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export, the lines dated before its period: count, distinct invoices and the largest lateness in days."""
    day = invoice_day("invoicedate")
    lines = raw.select("export_id", "invoice", day.alias("line_day"))
    joined = lines.join(exports.select("export_id", "covers_from"), "export_id")
    late = joined.where(F.col("line_day") < F.col("covers_from"))
    return late.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.countDistinct("invoice").alias("late_invoices"),
        F.max(F.datediff("covers_from", "line_day")).cast("int").alias("max_days_late"),
    )
