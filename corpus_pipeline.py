"""From raw documents to encoded training text, in stages that each take the table the one before has written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import exact_duplicates, normalized
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.pieces import encode_documents
from tillroll.llm.tables import read_table
from tillroll.llm.toxicity import toxicity_scores
from tillroll.session import checkpoint_dir, unique_suffix


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the models learned from the folder's labels don't find toxic."""
    return toxicity_scores(docs, read_table(spark, data_dir, "labels")).where("predicted = 0").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that has the same text but for white space; rows without an id stay.

    A row counts by its id and text, so another text under the same id stays too.
    """
    key = ["doc_id", "text_sha256"]
    dropped = exact_duplicates(docs).where("not kept and doc_id is not null").select(*key).distinct()
    rows = docs.where("doc_id is not null").select(F.struct("*").alias("row"), "doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
    same = Window.partitionBy(*key).orderBy(F.length("row.text").desc())
    first = rows.join(dropped, key, "left_anti").withColumn("place", F.row_number().over(same)).where("place = 1")
    return first.select("row.*").unionByName(docs.where("doc_id is null"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return docs.join(near_duplicates(docs, shingle_words=5).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that their sources' words come near the target weights.

    A document goes to each output shard that takes its first word.  The rows of a shard lie together.
    """
    shards = F.max(F.struct(F.size("shards").alias("copies"), "shards"))["shards"]
    copies = mixed_documents(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(shards.alias("shards"))
    return (
        docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
        .select("row", F.explode("shards").alias("shard"))
        .repartition("shard").sortWithinPartitions("shard").select("row.*")
    )


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids; each decodes to its text."""
    return encode_documents(docs).withColumn("n_tokens", F.size("ids")).drop("restored")


#: Each stage takes (session, documents, data folder); all but the last return the documents' own columns.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixture", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written as Parquet and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{unique_suffix()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
