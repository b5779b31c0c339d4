"""Readers of the raw input tables.

Invoice lines arrive as spreadsheet exports whose cells are text.  They are read
with an explicit all-text schema (only ``export_id`` is numeric), so nothing is
inferred or parsed at the scan and Parquet column pruning and filter pushdown
still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TEXT_COLUMNS = [
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
]
RAW_COLUMNS = ["export_id", *RAW_TEXT_COLUMNS]

RAW_LINES_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_TEXT_COLUMNS]
)

LINE_EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("covers_from", T.DateType()),
        T.StructField("covers_to", T.DateType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

PRODUCT_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

# Export headers after trimming and lower-casing that name a canonical raw column.
HEADER_ALIASES = {"customer id": "customer_id"}


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table (one Parquet file or folder) in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and map header aliases to canonical names."""
    names = []
    for name in df.columns:
        clean = name.strip().lower()
        names.append(HEADER_ALIASES.get(clean, clean))
    return df.toDF(*names)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines with every cell as text, headers normalised.

    Files whose cells are stored as anything but text are refused: a number or date
    no longer shows how the export wrote it.
    """
    raw = normalize_headers(spark.read.parquet(path))
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"export lines at {path} lack columns {missing}")
    typed = [c for c in RAW_TEXT_COLUMNS if raw.schema[c].dataType != T.StringType()]
    if typed:
        raise ValueError(f"export lines at {path} hold columns that are not text: {typed}")
    return raw.select(F.col("export_id").cast("bigint").alias("export_id"), *RAW_TEXT_COLUMNS)


def read_line_exports(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of export files, one row per export."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_EXPORTS_SCHEMA.fields])


def read_product_master(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue, one row per listed stock code."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_MASTER_SCHEMA.fields])


class InputTables:
    """The raw inputs of one data folder: invoice lines, export manifest and catalogue."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def invoice_lines(self) -> DataFrame:
        return read_raw_lines(self.spark, table_path(self.data_dir, "invoice_lines"))

    def line_exports(self) -> DataFrame:
        return read_line_exports(self.spark, table_path(self.data_dir, "line_exports"))

    def product_master(self) -> DataFrame:
        return read_product_master(self.spark, table_path(self.data_dir, "product_master"))
