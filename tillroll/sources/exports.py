"""Staging of export files and JSON record output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import reliable_checkpoint
from tillroll.sources.tables import RAW_COLUMNS, RAW_LINES_SCHEMA
from tillroll.sources.warehouse import Warehouse

STAGED_SCHEMA = T.StructType(
    [
        *RAW_LINES_SCHEMA.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)
STAGE_LOG_SCHEMA = T.StructType([T.StructField("export_id", T.LongType()), T.StructField("load_id", T.LongType())])


def stage_exports(
    wh: Warehouse,
    raw: DataFrame,
    exports: DataFrame,
    table: str = "raw_lines",
    max_exports: int | None = None,
) -> DataFrame:
    """Append the raw lines of exports not yet staged, with their file name and export time.

    Lines are copied as text, unchanged.  Exports already in the staging log are
    skipped; the exports of one run are written to a folder of their own before the
    log is appended, so a run stopped in between is repeated without doubling rows.  Lines whose export is not in the manifest go
    to ``<table>_unknown_export``.  Returns the staged rows.
    """
    log_name = f"{table}_stage_log"
    log = wh.read_or_empty(log_name, STAGE_LOG_SCHEMA)
    todo = exports.join(log, "export_id", "left_anti").orderBy("exported_at", "export_id")
    if max_exports is not None:
        todo = todo.limit(max_exports)
    todo = reliable_checkpoint(
        todo.select("export_id", "file_name", F.col("exported_at").cast("timestamp").alias("exported_at"))
    )
    if not todo.isEmpty():
        staged = raw.join(todo, "export_id").select(*STAGED_SCHEMA.fieldNames())
        wh.write_load(staged, table, log_name, todo.select("export_id"))
    unknown = raw.join(exports.select("export_id"), "export_id", "left_anti").select(*RAW_COLUMNS)
    wh.overwrite(unknown, f"{table}_unknown_export")
    if not wh.exists(table):
        return wh.spark.createDataFrame([], STAGED_SCHEMA)
    return wh.read(table, STAGED_SCHEMA).select(*STAGED_SCHEMA.fieldNames())


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row in a column ``json``; null fields are written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of JSON lines, one object per row with null fields kept, and read it back as text."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.text(path).select(F.col("value").alias("json"))
