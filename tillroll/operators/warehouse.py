"""The star schema: fact table, dimensions and their audits.

The fact table has one folder for each load.  A full load replaces the table; an
incremental load adds a folder with the exports it brings and records them in a
load log, so a repeated or resumed run never doubles an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.aggregates import exact_sum
from tillroll.functions.parsing import int_or_fail
from tillroll.functions.presence import with_match_flag
from tillroll.operators.cleaning import clean_transactions
from tillroll.session import reliable_checkpoint
from tillroll.sources.warehouse import Warehouse

FACT_COLUMNS = [
    "invoice_no",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "total_amount",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
STORED_FACT_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, T.StructField("export_id", T.LongType()), T.StructField("load_id", T.LongType())]
)
MERGED_FACT_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields,
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("month", T.StringType()),
    ]
)
#: Where the lines of an invoice lie in the merged fact.
MERGED_KEY_SCHEMA = T.StructType([T.StructField(name, MERGED_FACT_SCHEMA[name].dataType) for name in ("invoice_no", "export_id", "month")])

DIM_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("country", T.StringType())]
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("description", T.StringType())]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("load_id", T.LongType()),
    ]
)

# Descriptions that count as missing when choosing a product's description.
MISSING_DESCRIPTIONS = ["nan", ""]


def fact_rows(clean: DataFrame, keep_export_id: bool = False) -> DataFrame:
    """Fact rows of clean lines: the invoice date as a date and quantity as an int.

    A quantity beyond the int range fails the job rather than wrapping.
    """
    cols = [
        F.col("invoice_no"),
        F.to_date("invoice_date").alias("invoice_date"),
        F.col("stock_code"),
        F.col("description"),
        int_or_fail("quantity", "quantity").alias("quantity"),
        F.col("unit_price").cast("double"),
        F.col("customer_id").cast("bigint"),
        F.col("country"),
        F.col("total_amount").cast("double"),
    ]
    if keep_export_id:
        cols.append(F.col("export_id"))
    return clean.select(*cols)


def create_warehouse(wh: Warehouse, fact_table: str = "fact_sales") -> None:
    """Create the fact table and the three dimensions if they do not exist."""
    wh.create_if_missing(fact_table, STORED_FACT_SCHEMA, partition_by=["load_id"])
    wh.create_if_missing("dim_customer", DIM_CUSTOMER_SCHEMA)
    wh.create_if_missing("dim_product", DIM_PRODUCT_SCHEMA)
    wh.create_if_missing("dim_date", DIM_DATE_SCHEMA)


def load_fact_sales(wh: Warehouse, clean: DataFrame, table: str = "fact_sales") -> DataFrame:
    """Replace every row of the fact table with the fact rows of ``clean``; returns the stored fact.

    The load log is emptied first and written last, with the exports present.  A later incremental load continues from
    this state; after a load that was stopped in between, it finds an empty log and loads everything anew.
    """
    create_warehouse(wh, table)
    wh.overwrite(wh.spark.createDataFrame([], LOAD_LOG_SCHEMA), f"{table}_load_log")
    rows = fact_rows(clean, keep_export_id=True).withColumn("load_id", F.lit(0).cast("bigint"))
    stored = wh.overwrite(rows, table, partition_by=["load_id"])
    loaded = stored.select("export_id", F.lit(None).cast("timestamp_ntz").alias("exported_at"), "load_id").distinct()
    wh.overwrite(loaded.coalesce(1), f"{table}_load_log")
    out = stored.select(*FACT_COLUMNS)
    print(f"loaded rows into {table}: {out.count()}")
    return out


def pending_exports(wh: Warehouse, exports: DataFrame, table: str = "fact_sales") -> DataFrame:
    """Exports of the manifest not yet recorded in the table's load log, oldest export first."""
    log = wh.read_or_empty(f"{table}_load_log", LOAD_LOG_SCHEMA)
    return exports.join(log.select("export_id"), "export_id", "left_anti").orderBy("exported_at", "export_id")


def incremental_fact_load(
    wh: Warehouse,
    raw: DataFrame,
    exports: DataFrame,
    table: str = "fact_sales",
    max_exports: int | None = None,
) -> DataFrame:
    """Clean and load only exports not loaded before, then record them as loaded.

    The exports of one run are written in a single job to a folder of their own,
    which a rerun replaces whole if the run stopped before the log was written.
    ``max_exports`` bounds how many exports one run takes, oldest first; the rest
    wait for the next run.
    """
    create_warehouse(wh, table)
    pending = pending_exports(wh, exports, table).select("export_id", "exported_at")
    if max_exports is not None:
        pending = pending.limit(max_exports)
    todo = reliable_checkpoint(pending)
    if not todo.isEmpty():
        lines = raw.join(todo.select("export_id"), "export_id", "left_semi")
        wh.write_load(fact_rows(clean_transactions(lines), keep_export_id=True), table, f"{table}_load_log", todo)
    return wh.read(table, STORED_FACT_SCHEMA).select(*FACT_COLUMNS)


def merge_resent_invoices(wh: Warehouse, clean: DataFrame, exports: DataFrame, table: str = "fact_sales_merged") -> DataFrame:
    """Upsert clean lines into the fact by invoice number.

    For every invoice number except ``nan`` only the lines of the export with the
    latest ``exported_at`` survive; lines of ``nan`` invoices are all kept.  Rows already
    stored from an incoming export are replaced, so merging an export twice changes
    nothing, and merging exports one by one equals merging them at once.

    The table is partitioned by invoice month.  A merge rewrites the months of its
    incoming lines and those that hold earlier copies of them; the files of other
    months stay.  ``<table>_keys`` tells where copies are: it has a row for each
    invoice, export and month, so the lines themselves aren't searched.  Keys are written
    before the lines they stand for, so a merge stopped in between leaves keys too
    many, never too few.
    """
    month = F.coalesce(F.date_format("invoice_date", "yyyy-MM"), F.lit("undated"))
    columns = MERGED_FACT_SCHEMA.fieldNames()
    combined = (
        fact_rows(clean, keep_export_id=True)
        .join(exports.select("export_id", "exported_at"), "export_id")
        .withColumn("month", month).select(*columns)
    )
    had_table = wh.exists(table)
    incoming = combined = reliable_checkpoint(combined)
    keys = incoming.select(*MERGED_KEY_SCHEMA.fieldNames())
    if had_table:
        stored = wh.read(table, MERGED_FACT_SCHEMA).where("invoice_no is not null")
        if not wh.exists(f"{table}_keys"):
            wh.overwrite_partitions(stored.select(*keys.columns).distinct(), f"{table}_keys", ["month"])
        known = wh.read(f"{table}_keys", MERGED_KEY_SCHEMA)
        invoices = incoming.where("invoice_no <> 'nan'").select("invoice_no").distinct()
        merged_again = incoming.select("export_id").distinct()
        touched = reliable_checkpoint(
            incoming.select("month")
            .union(known.join(invoices, "invoice_no", "left_semi").select("month"))
            .union(known.join(merged_again, "export_id", "left_semi").select("month"))
            .distinct()
        )
        keys = keys.union(known.join(F.broadcast(touched), "month", "left_semi").select(*keys.columns))
    wh.overwrite_partitions(reliable_checkpoint(keys.distinct()).hint("rebalance", "month"), f"{table}_keys", ["month"])
    if had_table:
        kept = stored.join(F.broadcast(touched), "month", "left_semi").join(merged_again, "export_id", "left_anti")
        combined = incoming.unionByName(kept)
    # Only invoices that several exports carry have lines to drop.  Other lines,
    # and those without an invoice number, skip the per-invoice step and its
    # shuffle.  The first and latest export per invoice are partially aggregated,
    # so an invoice with very many lines is reduced map-side before the shuffle.
    numbered = combined.where(F.col("invoice_no") != "nan")
    latest = numbered.groupBy("invoice_no").agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("exported_at"))
    flagged = with_match_flag(combined, ["invoice_no"], latest.where("first < exported_at"), "resent")
    resent = flagged.where("resent and invoice_no <> 'nan'").join(latest, ["invoice_no", "exported_at"])
    rows = resent.select(*columns).unionByName(flagged.where("not resent or invoice_no = 'nan'").select(*columns))
    if had_table:
        # A month whose lines have all moved elsewhere is rewritten too: one row of nulls stands for it.
        empty = touched.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in MERGED_FACT_SCHEMA[:-1]), "month")
        # The merge rewrites partitions it also reads: cut the lineage first.
        rows = reliable_checkpoint(rows.unionByName(empty))
    wh.overwrite_partitions(rows.hint("rebalance", "month"), table, ["month"])
    return wh.read(table, MERGED_FACT_SCHEMA).where("invoice_no is not null").select(*FACT_COLUMNS)


def build_dim_customer(fact: DataFrame) -> DataFrame:
    """Each customer's country on its latest invoice date; the greatest text on a tie."""
    latest = F.max(F.struct("invoice_date", "country"))
    return fact.groupBy("customer_id").agg(latest.alias("m")).select("customer_id", F.col("m.country").alias("country"))


def build_dim_product(fact: DataFrame) -> DataFrame:
    """Each stock code's latest non-missing description (greatest text on a date tie).

    Codes whose lines all lack a description get the latest missing text.
    """
    present = ~F.col("description").isin(MISSING_DESCRIPTIONS) & F.col("description").isNotNull()
    best = F.max(F.struct(present.alias("present"), F.col("invoice_date"), F.col("description")))
    return fact.groupBy("stock_code").agg(best.alias("m")).select(
        "stock_code", F.col("m.description").alias("description")
    )


def build_dim_date(fact: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last invoice date, with its calendar attributes."""
    bounds = fact.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        F.weekday("date").cast("int").alias("day_of_week"),
        F.weekofyear("date").cast("int").alias("week"),
    )


def key_violations(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated primary keys of dimension tables.

    ``dims`` maps a dimension name to the table and its key column.  Keys are
    compared after casting to text.
    """
    parts = []
    for name, (dim, key) in dims.items():
        counts = dim.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        parts.append(
            counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
                F.lit(name).alias("dimension"), "key_value", "occurrences"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_facts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Stock codes of the fact that the catalogue lacks, with their lines and revenue."""
    orphans = fact.join(products.select("stock_code"), "stock_code", "left_anti")
    return orphans.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("total_amount").alias("revenue"),
    )


def row_audit(raw: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Row and column counts of the raw lines, the clean lines and the loaded fact."""
    stages = [("raw", raw), ("clean", clean), ("fact", fact)]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.col("rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for stage, df in stages
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
