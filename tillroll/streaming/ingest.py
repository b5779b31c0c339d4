"""Continuous ingestion of landed export files.

Export files land in a folder; a file stream source reads them in arrival order
with the all-text schema, at most ``max_files_per_trigger`` per micro-batch.
The fact stream writes through Spark's file sink, whose commit log makes each
micro-batch appear exactly once, even when a batch is re-run after a restart
from the checkpoint.

The daily mart stores changes.  Each micro-batch adds a folder with what it brought
to each day: revenue, and invoices not seen before on that day, which a state store
tells apart.  A re-run of the same batch id replaces its own folder, and no batch
reads what earlier ones wrote.  Late lines update their own day whenever they
arrive, and an invoice whose lines arrive in several exports counts once.

The customer mart stores changes in the same way, by customer, so a micro-batch
writes only its own customers.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.aggregates import money_units, sum_of_units
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.warehouse import FACT_COLUMNS, fact_rows
from tillroll.sources.tables import RAW_LINES_SCHEMA

#: The store that keeps state on disk.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw export lines as a stream, in file arrival order, with the all-text schema."""
    return (
        spark.readStream.schema(RAW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def fact_stream(raw_stream: DataFrame) -> DataFrame:
    """Clean lines of the stream as fact rows (stateless, so every batch is independent)."""
    return fact_rows(clean_transactions(raw_stream))


def start_fact_ingest(raw_stream: DataFrame, fact_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the fact rows of every arriving export to a Parquet fact table, exactly once."""
    return (
        fact_stream(raw_stream)
        .select(*FACT_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start(fact_dir)
    )


def daily_changes(facts: DataFrame) -> DataFrame:
    """What each row of ``facts`` adds to its day: (``date``, ``units`` of money, ``orders``).

    The first row of an invoice on a day adds an order; on a stream, the state store remembers which came before.
    """
    day, nothing = F.col("invoice_date").alias("date"), F.lit(0).cast("long")
    spent = facts.select(day, money_units("total_amount").alias("units"), nothing.alias("orders"))
    invoices = facts.where("invoice_no is not null").select("invoice_date", "invoice_no").dropDuplicates(["invoice_date", "invoice_no"])
    return spent.unionByName(invoices.select(day, nothing.alias("units"), F.lit(1).cast("long").alias("orders")))


def write_daily_changes(changes: DataFrame, batch_id: int, mart_dir: str) -> None:
    """Store the changes of one micro-batch, a row per day; a re-run of the batch replaces them."""
    days = changes.groupBy("date").agg(F.sum("units").alias("units"), F.sum("orders").alias("orders"))
    days.write.mode("overwrite").parquet(f"{mart_dir}/batch_id={batch_id}")


def _start_with_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state is kept on disk, so that it may outgrow memory."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def customer_changes(facts: DataFrame) -> DataFrame:
    """What each row of ``facts`` adds to its customer: (``customer_id``, ``last_purchase_date``, ``units`` of money, ``invoices``).

    The first row of a customer's invoice adds an invoice; on a stream, the state store remembers which came before.
    """
    day, nothing = F.col("invoice_date").alias("last_purchase_date"), F.lit(0).cast("long")
    spent = facts.select("customer_id", day, money_units("total_amount").alias("units"), nothing.alias("invoices"))
    invoices = facts.where("invoice_no is not null").select("customer_id", "invoice_no").dropDuplicates(["customer_id", "invoice_no"])
    return spent.unionByName(
        invoices.select("customer_id", F.lit(None).cast("date").alias("last_purchase_date"), nothing.alias("units"), F.lit(1).cast("long").alias("invoices"))
    )


def write_customer_changes(changes: DataFrame, batch_id: int, mart_dir: str) -> None:
    """Store the changes of one micro-batch, a row per customer; a re-run of the batch replaces them."""
    customers = changes.groupBy("customer_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.sum("units").alias("units"), F.sum("invoices").alias("invoices")
    )
    customers.write.mode("overwrite").parquet(f"{mart_dir}/batch_id={batch_id}")


def start_daily_sales(raw_stream: DataFrame, mart_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the daily sales mart current as lines stream in."""
    return _start_with_state(
        daily_changes(fact_stream(raw_stream))
        .writeStream.foreachBatch(lambda batch, number: write_daily_changes(batch, number, mart_dir))
        .option("checkpointLocation", checkpoint_dir),
        raw_stream.sparkSession,
    )


def start_customer_rfm(raw_stream: DataFrame, mart_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep each customer's last purchase, invoice count and spend current as lines stream in."""
    return _start_with_state(
        customer_changes(fact_stream(raw_stream))
        .writeStream.foreachBatch(lambda batch, number: write_customer_changes(batch, number, mart_dir))
        .option("checkpointLocation", checkpoint_dir),
        raw_stream.sparkSession,
    )


def read_daily_sales_mart(spark: SparkSession, mart_dir: str) -> DataFrame:
    """The streamed daily mart in date order."""
    return spark.read.parquet(mart_dir).groupBy("date").agg(
        sum_of_units("units").alias("revenue"), F.sum("orders").alias("orders")
    ).orderBy("date")


def read_customer_rfm_mart(spark: SparkSession, mart_dir: str, as_of: dt.date | str) -> DataFrame:
    """The streamed customer mart with recency as of ``as_of``."""
    as_of_date = F.lit(str(as_of)).cast("date")
    return spark.read.parquet(mart_dir).groupBy("customer_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.sum("invoices").alias("frequency"), sum_of_units("units").alias("monetary")
    ).withColumn("recency", F.datediff(as_of_date, "last_purchase_date").cast("int"))
