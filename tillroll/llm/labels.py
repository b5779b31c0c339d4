"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier learns from.
MOST_LABELLED = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """Texts with their label, as (``text``, ``label`` int): at most ``most`` labelled ids, picked by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the column ``label``.  Rows without an
    id or label are left out; of several labels of an id the highest counts.  The ids are few enough to send
    to every task, so the texts of other documents stay where they are.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
