"""Quality grades of documents from an ordinal regression on hashed text.

Grades are ordered, so one weight per text feature serves all of them, and rising thresholds on the weighted sum
separate neighbouring grades: P(grade > k) = logistic(sum - threshold k).  Features are the three-byte sequences
of the whole text, hashed; a text's vector holds the roots of their counts at length 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.hashing import text_blocks
from tillroll.llm.labels import labelled_texts
from tillroll.llm.tables import read_table, with_workers

FEATURES = 1 << 14
#: Labelled documents that the model is fitted on, in one task.
MOST_GRADED = 5_000
#: Documents are selected from this chance of the grade asked for.
SELECTED_FROM = 0.5
_STEPS = 300


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows as (offset of each row's first feature and the end, features, values)."""
    for _, data, offsets in text_blocks(column):
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        whole = rows[:-2] == rows[2:] if len(data) > 2 else np.zeros(0, bool)
        codes = data.astype(np.uint32)
        grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[whole] if len(whole) else np.zeros(0, np.uint32)
        hashed = (grams * np.uint32(2654435769)) >> np.uint32(32 - 14)
        keys, counts = np.unique(rows[:-2][whole] * FEATURES + hashed if len(whole) else np.zeros(0, np.int64), return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(offsets)) * FEATURES)
        lengths = np.maximum(1, np.add.reduceat(np.append(counts, 0), starts[:-1]))
        yield starts, keys % FEATURES, np.sqrt(counts / np.repeat(lengths, np.diff(starts)))


def weighted_sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for rows without features."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


def grade_chances(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each row and threshold k."""
    return 1 / (1 + np.exp(-np.clip(sums[:, None] - thresholds, -30, 30)))


def fit_grades(column: pa.Array, grades: np.ndarray, top: int) -> np.ndarray:
    """Weights, then thresholds, that make the given grades (0 to ``top``) likeliest, with a slight pull to 0.

    Thresholds stay ordered: each is the one before plus a positive gap.
    """
    blocks = list(text_features(column))
    at = np.cumsum([0, *(len(b[1]) for b in blocks)])
    starts = np.concatenate([b[0][:-1] + n for b, n in zip(blocks, at)] + [at[-1:]]).astype(np.int64)
    features, values = (np.concatenate([b[i] for b in blocks] or [np.zeros(0)]) for i in (1, 2))
    features, row_of = features.astype(np.int64), np.repeat(np.arange(len(grades)), np.diff(starts))
    state = np.zeros(FEATURES + top)
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, _STEPS + 1):
        weights, gaps = state[:FEATURES], np.exp(state[FEATURES + 1 :])
        thresholds = state[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = grade_chances(weighted_sums(starts, weights[features] * values), thresholds)
        edges = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        rows = np.arange(len(grades))
        chance = np.maximum(1e-9, edges[rows, grades] - edges[rows, grades + 1])
        slopes = edges * (1 - edges)
        lower, upper = slopes[rows, grades] / chance, slopes[rows, grades + 1] / chance
        push = (lower - upper) / len(grades)
        for_thresholds = np.array([
            (np.where(grades == k, upper, 0) - np.where(grades == k + 1, lower, 0)).sum() / len(grades) for k in range(top)
        ])
        gradient = np.concatenate([
            np.bincount(features, values * push[row_of], FEATURES) - 1e-5 * weights,
            [for_thresholds.sum()], gaps * for_thresholds[::-1].cumsum()[::-1][1:],
        ])
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return np.concatenate([state[:FEATURES], state[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(state[FEATURES + 1 :]))])])


def fit_quality(labelled: DataFrame, top: int) -> np.ndarray:
    """Fit on ``labelled`` (``text``, ``label`` a grade from 0 to ``top``), a bounded sample that meets in one task."""
    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("label", pa.int32())])).sort_by([("label", "ascending"), ("text", "ascending")])
        state = np.zeros(FEATURES + top)
        if len(rows):
            state = fit_grades(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64), top)
        yield pa.RecordBatch.from_arrays([pa.array([state.tolist()])], ["state"])

    found = with_workers(labelled).select("text", "label").repartition(1).mapInArrow(fitted, "state array<double>").first()
    return np.array(found["state"]) if found else np.zeros(FEATURES + top)


def grade_documents(docs: DataFrame, state: np.ndarray, wanted: int = 1) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` (of grade ``wanted`` or better) and ``kept`` (from 0.5)."""
    sent = with_workers(docs).sparkSession.sparkContext.broadcast(state)
    new = ("expected_grade", "tail_probability", "kept")
    own = [c for c in docs.columns if c not in new]

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = sent.value[:FEATURES], sent.value[FEATURES:]
        for batch in batches:
            sums = [weighted_sums(starts, weights[features] * values) for starts, features, values in text_features(batch.column("text"))]
            above = grade_chances(np.concatenate([np.zeros(0), *sums]), thresholds)
            tail = above[:, wanted - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1)), pa.array(tail), pa.array(tail >= SELECTED_FROM)], [*own, *new]
            )

    schema = docs.select(*own).schema.add(new[0], T.DoubleType()).add(new[1], T.DoubleType()).add(new[2], T.BooleanType())
    return docs.select(*own).mapInArrow(graded, schema)


def quality_grades(docs: DataFrame, graded: DataFrame, top: int, most_graded: int = MOST_GRADED) -> DataFrame:
    """Grade every row of ``docs`` (``doc_id``, ``text``) after learning from ``graded`` (``doc_id``, ``grade`` 0 to ``top``).

    Returns ``docs`` with ``expected_grade`` (0 to ``top``), ``tail_probability`` (that the grade is above 0) and
    ``kept``.  Null and empty texts have no features and get the grades' overall chances.  Without any grades
    every chance is one half.
    """
    return grade_documents(docs, fit_quality(labelled_texts(docs, graded, "grade", most_graded), top))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three grades: poor, good but toxic, good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & F.col("toxic").isNotNull(), 2 - F.col("toxic"))
    graded = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality_grades(docs, graded, top=2).select("doc_id", "expected_grade", "tail_probability", "kept")
