"""Exact duplicates: documents with the same text once white space is left out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import SPACES, read_table, stored


def normalized(text: Column) -> Column:
    """The text without its ASCII white space; a null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id`` long, ``text`` string) by equal normalised text.

    Groups form on ``hashed``, a 128-bit content hash.  Inside each group of several rows the texts' bytes
    are compared through their smallest and largest value: they agree only if all are equal.  A group
    that holds different texts is split by the texts themselves.  Both steps are pre-aggregated, so a
    text that a third of all rows repeat costs one row per task.

    Of equal texts the row with the most code points before normalising stays, then the smallest
    ``doc_id``.  Returns, a row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` (rows),
    ``kept``, ``text_sha256`` of the normalised text.  Null and blank texts are equal to each other.
    Repeated rows count each, and share ``kept``.  A row without an id is kept only if its text has no
    row with an id.  Other columns are ignored.
    """
    text = normalized(F.col("text"))
    digests = stored(docs.select(
        "doc_id",
        hashed(text).alias("hash"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        F.unhex(F.sha2(text, 256)).alias("sha256"),
    ))
    mixed = (
        docs.select(hashed(text).alias("hash"), text.alias("content"))
        .groupBy("hash").agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low != high").select("hash")
    )
    return _grouped(docs, digests, stored(mixed), hashed)


def _grouped(docs: DataFrame, digests: DataFrame, mixed: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    digests = digests.withColumn("content", F.lit(""))
    if not mixed.isEmpty():
        text = normalized(F.col("text"))
        apart = docs.select(
            "doc_id", hashed(text).alias("hash"), F.length(F.coalesce("text", F.lit(""))).alias("length"),
            F.unhex(F.sha2(text, 256)).alias("sha256"), text.alias("content"),
        ).join(mixed, "hash", "left_semi")
        digests = digests.join(mixed, "hash", "left_anti").unionByName(apart)
    groups = digests.groupBy("hash", "content").agg(
        F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return (
        digests.join(groups, ["hash", "content"])
        .select(
            "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
            F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups of every document."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
