"""Shared state of the jobs run over one input folder."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.warehouse import FACT_COLUMNS, STORED_FACT_SCHEMA, fact_rows
from tillroll.session import hadoop_path
from tillroll.sources.tables import InputTables
from tillroll.sources.warehouse import Warehouse


FACT_SOURCE_CONF = "spark.tillroll.fact.source"


class JobContext:
    """Inputs, warehouse and the lazily planned clean lines and fact rows of one input folder.

    The clean lines and fact rows are plans, not stored results: a job that needs
    the fact computes it from the raw scan in the same plan, so it never reads a
    table another job may be rewriting.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = InputTables(spark, data_dir)
        self.wh = Warehouse.for_inputs(spark, data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.invoice_lines()

    @cached_property
    def exports(self) -> DataFrame:
        return self.inputs.line_exports()

    @cached_property
    def products(self) -> DataFrame:
        return self.inputs.product_master()

    @cached_property
    def clean(self) -> DataFrame:
        return clean_transactions(self.raw)

    @cached_property
    def fact(self) -> DataFrame:
        """Fact rows planned from the raw lines, or the stored fact table when the session says so.

        A full refresh loads the fact once and then sets ``spark.tillroll.fact.source``
        to ``warehouse``, so later steps scan the typed, column-pruned fact
        table instead of parsing the raw text again.
        """
        if self.spark.conf.get(FACT_SOURCE_CONF, "raw") == "warehouse" and self.wh.exists("fact_sales"):
            return self.wh.read("fact_sales", STORED_FACT_SCHEMA).select(*FACT_COLUMNS)
        return fact_rows(self.clean)


_MEMO: dict[tuple, object] = {}
_MEMO_LOCK = threading.Lock()


def input_fingerprint(ctx: JobContext) -> tuple:
    """Size and modification time of each input table, wherever its file system is."""
    marks = []
    for name in ("invoice_lines", "line_exports", "product_master"):
        system, path = hadoop_path(ctx.spark, f"{ctx.data_dir}/{name}.parquet")
        marks.append((name, system.getContentSummary(path).getLength(), system.getFileStatus(path).getModificationTime()))
    return tuple(marks)


def mark_stored(ctx: JobContext, table: str) -> None:
    """Record the inputs that a stored table was just built from."""
    ctx.wh.replace(ctx.spark.createDataFrame([(repr(input_fingerprint(ctx)),)], "inputs string"), f"{table}_inputs")


def served_table(ctx: JobContext, table: str, build: Callable[[JobContext], object]) -> DataFrame:
    """A stored table as it is; built first only if it is missing or was built from other inputs.

    ``build`` stores the table and marks it with :func:`mark_stored`.
    """
    marked = f"{table}_inputs"
    if not (ctx.wh.exists(marked) and ctx.wh.read(marked).first()["inputs"] == repr(input_fingerprint(ctx))):
        build(ctx)
    return ctx.wh.read(table)


def session_memo(ctx: JobContext, key: str, build):
    """Reuse an expensive fitted object (a model, a backtest) within one application.

    Entries are keyed by the application, the input folder and its
    fingerprint, so changed inputs are fitted again.
    """
    full = (ctx.spark.sparkContext.applicationId, ctx.data_dir, input_fingerprint(ctx), key)
    with _MEMO_LOCK:
        if full in _MEMO:
            return _MEMO[full]
    value = build()
    with _MEMO_LOCK:
        _MEMO[full] = value
    return value
