"""Permanent named tables that other applications query, replaced together.

Every table has two slots, partitions of one catalog table.  A reload fills the slot that nobody reads and then adds one
row to the table ``publications``, which says which slot counts.  The names that readers use are views of that
slot, so all of them switch with that row, and a load that stops or fails before it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import hadoop_path, unique_suffix, warehouse_root

#: Buckets of tables that are joined on a common key.
BUCKETS = 16


class PublishedTables:
    """Named tables of one catalog database, kept under the warehouse root.

    With a permanent catalog (a metastore) later applications find the names at once.  A session whose catalog ends
    with it, Spark's default, finds them after :meth:`attach`.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, tuple[str, str | None]], database: str = "default"):
        """``tables``: for each name its columns as DDL, and the column to bucket it by, if any."""
        self.spark, self.tables, self.database = spark, tables, database
        self.root = f"{warehouse_root(spark)}/published/{database}"

    def attach(self) -> None:
        """Create the tables and views that the catalog doesn't know, over the files that exist."""
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        sql(f"CREATE TABLE IF NOT EXISTS {self.database}.publications (number BIGINT, slot INT) USING parquet LOCATION '{self.root}/publications'")
        for name, (columns, key) in self.tables.items():
            bucketed = f"CLUSTERED BY ({key}) INTO {BUCKETS} BUCKETS" if key else ""
            if not self.spark.catalog.tableExists(f"{self.database}.{name}_slots"):
                sql(
                    f"CREATE TABLE {self.database}.{name}_slots ({columns}, slot INT) USING parquet "
                    f"PARTITIONED BY (slot) {bucketed} LOCATION '{self.root}/{name}'"
                )
                files, path = hadoop_path(self.spark, f"{self.root}/{name}")
                if files.exists(path):
                    sql(f"MSCK REPAIR TABLE {self.database}.{name}_slots")
            shown = ", ".join(column.split()[0] for column in columns.split(", "))
            sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS SELECT {shown} FROM {self.database}.{name}_slots "
                f"WHERE slot = (SELECT max_by(slot, number) FROM {self.database}.publications)"
            )

    def replace_all(self, build: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]]) -> None:
        """Replace every table at once.

        ``build`` gives a function for each table, in order; it takes a function that reads the new rows of a table built before it.
        """
        self.attach()
        latest = self.spark.table(f"{self.database}.publications").agg(F.max("number"), F.max_by("slot", "number")).first()
        number, slot = (latest[0] or 0) + 1, 1 - (latest[1] or 0)
        stored = lambda name: self.spark.table(f"{self.database}.{name}_slots").where(F.col("slot") == slot).drop("slot")

        def filled(name: str) -> DataFrame:
            # By path, files are read in even splits; by name, a task may get a whole bucket, and one key can fill a tenth of all rows.
            files, path = hadoop_path(self.spark, f"{self.root}/{name}/slot={slot}")
            return self.spark.read.schema(stored(name).schema).parquet(path.toString()) if files.exists(path) else stored(name)

        for name in self.tables:
            # Each task sorts its own rows into buckets: no shuffle gathers a bucket in one task.
            rows = build[name](filled)
            view = f"new_rows_{unique_suffix()}"
            rows.createOrReplaceTempView(view)
            columns = ", ".join(stored(name).columns)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.database}.{name}_slots PARTITION (slot = {slot}) SELECT {columns} FROM {view}")
            self.spark.catalog.dropTempView(view)
        self.spark.sql(f"INSERT INTO {self.database}.publications VALUES ({number}, {slot})")

    def contents(self) -> DataFrame:
        """``table_name``, ``rows`` and ``columns`` of every table, read by name in a session of its own."""
        reader = self.spark.newSession()
        counts = []
        for name in self.tables:
            table = reader.table(f"{self.database}.{name}")
            columns = F.array(*map(F.lit, table.columns))
            counts.append(table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.first(columns).alias("columns")).withColumn("columns", columns))
        result = counts[0]
        for count in counts[1:]:
            result = result.unionByName(count)
        return result
