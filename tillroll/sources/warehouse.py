"""Path-based warehouse tables stored as Parquet folders.

A :class:`Warehouse` is a root folder; each table is a sub-folder.  Tables are
replaced with ``mode("overwrite")`` (a rebuild of a mart), appended to, or, when
partitioned, have single partitions replaced with dynamic partition overwrite.
Tables that grow by loads keep one folder for each load, however many exports it
brings; a repeated load rewrites exactly its own files.

Small tables that several applications build and read at the same time, such as
forecasts, keep a folder for each version (:meth:`Warehouse.replace`).  Readers take the newest
one, and earlier ones stay, so nobody loses the files that they are reading.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import data_tag, hadoop_path, unique_suffix, warehouse_root

VERSION = "version-"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse that holds tables derived from one input folder."""
        return cls(spark, f"{warehouse_root(spark)}/{data_tag(spark, data_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder holds files, wherever its file system is."""
        return any(not child.startswith("_writing-") for child in self._children(name))

    def _children(self, name: str) -> list[str]:
        system, path = hadoop_path(self.spark, self.path(name))
        return [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []

    def _newest(self, name: str) -> str:
        """The folder of a table's newest version, or the table's own folder if it keeps none."""
        versions = [child for child in self._children(name) if child.startswith(VERSION)]
        return f"{self.path(name)}/{max(versions)}" if versions else self.path(name)

    def _add_folder(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a folder of its own within the table's, which gets its name once it is complete."""
        folder = f"{time.time_ns():020d}-{unique_suffix()}"
        writing, final = f"{self.path(name)}/_writing-{folder}", f"{self.path(name)}/{VERSION}{folder}"
        df.write.parquet(writing)
        system, path = hadoop_path(self.spark, writing)
        if not system.rename(path, hadoop_path(self.spark, final)[1]):
            raise OSError(f"could not complete {final}")
        return final

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Store a new version of a small table and return a reader of exactly these rows."""
        return self.spark.read.schema(df.schema).parquet(self._add_folder(df, name))

    def add_entry(self, df: DataFrame, name: str) -> None:
        """Add rows to a log that several applications write to at the same time."""
        self._add_folder(df, name)

    def entries(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a log."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a given schema fixes column and partition-column types."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._newest(name))

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def create_if_missing(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        """Create an empty table with a fixed schema unless it already exists."""
        if self.exists(name):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the whole table with ``df`` and return a reader of the stored rows."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df``; other partitions stay."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def write_load(self, df: DataFrame, name: str, log_name: str, done: DataFrame) -> None:
        """Add ``df`` to the table ``name`` as its next load, then log the rows of ``done`` with the load's number.

        A run stopped before the log is written leaves a folder that the next run replaces whole.  While the log is
        empty nothing counts as loaded, so the load replaces the whole table.  Log rows are written as one file: all or none.
        """
        last = self.read(log_name).agg(F.max("load_id")).first()[0] if self.exists(log_name) else None
        load_id = F.lit(0 if last is None else last + 1).cast("bigint")
        if last is None:
            self.overwrite(df.withColumn("load_id", load_id), name, partition_by=["load_id"])
        else:
            df.write.mode("overwrite").parquet(f"{self.path(name)}/load_id={last + 1}")
        self.append(done.withColumn("load_id", load_id).coalesce(1), log_name)

    def register_views(self, names: list[str], columns: dict[str, list[str]] | None = None) -> None:
        """Register stored tables as temporary views under their own names, for SQL over the warehouse.

        ``columns`` names the columns to show of a table; others show all.
        """
        for name in names:
            self.read(name).select(*(columns or {}).get(name, ["*"])).createOrReplaceTempView(name)

    def materialize(self, query: str | DataFrame, name: str) -> DataFrame:
        """Rebuild a table from a SQL statement (over registered views) or a DataFrame; returns the stored rows."""
        df = self.spark.sql(query) if isinstance(query, str) else query
        return self.overwrite(df, name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
