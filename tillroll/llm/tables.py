"""Reading the text tables of a data folder, and materialising intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir, reliable_checkpoint, ship_package, unique_suffix

#: The white space that separates words: the six ASCII characters.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder: later steps reread it, also after losing an executor."""
    return reliable_checkpoint(df)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder: computed once, while a checkpoint computes its last stage twice."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{unique_suffix()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_workers(df: DataFrame) -> DataFrame:
    """``df``, after making sure that Python workers can import this package."""
    ship_package(df.sparkSession)
    return df


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for a null.

    Every word and the white space before it become one character, so the length that is left counts words.
    """
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", "x")).cast("long")
