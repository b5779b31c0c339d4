"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary documents.

A model judges an expression at three levels: two words in a row, the single word, and its first letters.  At each level
a class counts the documents that hold the item, takes a discount off every count, and hands what it took to a backoff
distribution that both classes share.  For pairs, that is how many different words the second word follows.  So a rare word is
judged by its beginning, one that neither class knows says nearly nothing, and ordinary words can be toxic together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.hashing import LETTERS, hashed_runs, mix, text_blocks
from tillroll.llm.labels import MOST_LABELLED, labelled_texts
from tillroll.llm.tables import read_table, stored, with_workers, written

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
STEM_BYTES = 4
LEVELS = ("word", "stem")
#: What a text's evidence consists of.
EVIDENCE = ("mean", "surplus", "highest", "high", "pair_surplus", "highest_pair")
#: Pairs of words in fewer labelled documents are left out.
LEAST_PAIR_DOCUMENTS = 2
ORDINARY, TOXIC = 0, 1


@dataclass
class Level:
    """Documents of each class that hold each item; ``items`` are sorted hashes, ``counts`` has a row for each class."""

    items: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.discounts = np.array([_discounts(own) for own in self.counts])
        taken = np.take_along_axis(self.discounts, np.minimum(self.counts, 3), 1)
        self.totals = np.maximum(1, self.counts.sum(1))
        self.handed_on = np.maximum(1e-6, np.minimum(taken, self.counts).sum(1) / self.totals)

    def log_ratio(self, hashes: np.ndarray, left_out: int | None = None, shared: np.ndarray | None = None) -> np.ndarray:
        """Log of toxic over ordinary likelihood of each item.

        ``left_out``: the class of the text itself, if counted.  ``shared``: the items' backoff likelihoods, by default
        from how many documents of either class hold them.
        """
        counts = np.zeros((2, len(hashes)), np.int64)
        if len(self.items):
            at = np.minimum(np.searchsorted(self.items, hashes), len(self.items) - 1)
            counts = np.where(self.items[at] == hashes, self.counts[:, at], 0)
        if left_out is not None:
            counts[left_out] = np.maximum(0, counts[left_out] - 1)
        if shared is None:
            shared = (counts.sum(0) + 0.5) / (self.totals.sum() + 0.5 * max(1, len(self.items)))
        own = np.maximum(0, counts - np.take_along_axis(self.discounts, np.minimum(counts, 3), 1))
        likelihood = own / self.totals[:, None] + self.handed_on[:, None] * shared
        return np.log(likelihood[TOXIC] / likelihood[ORDINARY])


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of counts of 0, 1, 2 and more, from how many items have counts of 1 to 4."""
    having = np.bincount(np.minimum(counts, 5), minlength=6)[1:5] + 0.5
    base = having[0] / (having[0] + 2 * having[1])
    return np.array([0.0] + [np.clip(k - (k + 1) * base * having[k] / having[k - 1], 0.1, k - 0.01) for k in (1, 2, 3)])


@dataclass
class Followers:
    """How many different words each word follows; ``words`` are sorted hashes."""

    words: np.ndarray
    counts: np.ndarray

    def likelihood(self, hashes: np.ndarray) -> np.ndarray:
        """Share of all different pairs that end in each word."""
        found = np.zeros(len(hashes))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            found = np.where(self.words[at] == hashes, self.counts[at], 0)
        return (found + 0.5) / (self.counts.sum() + 0.5 * max(1, len(self.words)))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each two words in a row."""
    return mix(words[:-1] * np.uint64(0x9FB21C651E98DF25) + words[1:])


@dataclass
class ToxicityModel:
    levels: list[Level]
    pairs: Level
    followers: Followers
    #: Intercept and weights of the evidence values.
    weights: np.ndarray

    def evidence(self, column: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """How much likelier the toxic model finds each text than the ordinary one, a row for each text.

        The log-likelihood ratio per word; its clearly positive part, over the root of the number of words; that of
        the most toxic word; the mean of the three highest; and for pairs of words, the positive part and the highest.  All
        are 0 for texts without words.  ``labels`` are the classes of texts that the model has counted: each is judged as
        if it hadn't been.
        """
        out = np.zeros((len(column), len(EVIDENCE)))
        for first, data, offsets in text_blocks(column):
            hashes, at = hashed_runs(data, offsets, LETTERS, (STEM_BYTES,))
            ratios, pairs = self._ratios(hashes)
            if labels is not None:
                each = np.repeat(labels[first : first + len(at) - 1], np.diff(at)) == TOXIC
                toxic, ordinary = self._ratios(hashes, TOXIC), self._ratios(hashes, ORDINARY)
                ratios, pairs = np.where(each, toxic[0], ordinary[0]), np.where(each[1:], toxic[1], ordinary[1])
            for row, (start, end) in enumerate(zip(at[:-1], at[1:]), first):
                if end > start:
                    own = ratios[start:end]
                    high = np.unique(own)[-3:]
                    surplus = np.maximum(0, own - 1).sum() / np.sqrt(len(own))
                    both = pairs[start : end - 1] if end > start + 1 else np.zeros(1)
                    pair_surplus = np.maximum(0, both - 1).sum() / np.sqrt(len(own))
                    out[row] = own.mean(), surplus, high[-1], high.mean(), pair_surplus, both.max()
        return out

    def _ratios(self, hashes: list[np.ndarray], left_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log ratios of all words, and of each with the next."""
        words = np.mean([level.log_ratio(own, left_out) for level, own in zip(self.levels, hashes)], axis=0)
        return words, self.pairs.log_ratio(_pairs(hashes[0]), left_out, self.followers.likelihood(hashes[0][1:]))

    def score(self, column: pa.Array) -> np.ndarray:
        return _probability(self.evidence(column), self.weights)


def _probability(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + evidence @ weights[1:], -30, 30)))


def _calibrated(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on the evidence, by Newton's method with a slight pull towards 0."""
    scale = np.concatenate([[1.0], np.maximum(1e-3, evidence.std(0))])
    rows, weights = np.column_stack([np.ones(len(evidence)), evidence]) / scale, np.zeros(len(scale))
    pull = np.diag([1e-3] + [0.1] * evidence.shape[1])

    def loss(at: np.ndarray) -> float:
        return np.logaddexp(0, np.where(labels == TOXIC, -1, 1) * (rows @ at)).sum() + at @ pull @ at / 2

    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + pull, rows.T @ (labels - chance) - pull @ weights)
        while np.abs(step).max() > 1e-7 and loss(weights + step) > loss(weights):
            step = step / 2
        if np.abs(step).max() <= 1e-7:
            break
        weights = weights + step
    return weights / scale


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words, first letters and pairs of words of each labelled text, as hashes; ``ends_in``: a pair's second word."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column("text")):
            hashes, at = hashed_runs(data, offsets, LETTERS, (STEM_BYTES,))
            for row, (start, end) in enumerate(zip(at[:-1], at[1:])):
                items = [(level, np.unique(own[start:end]), None) for level, own in zip(LEVELS, hashes)]
                pairs, at_word = np.unique(_pairs(hashes[0][start:end]), return_index=True)
                items.append(("pair", pairs, hashes[0][start:end][1:][at_word]))
                for level, own, ends in items:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([level] * len(own), pa.string()), pa.array(own.view(np.int64)),
                        pa.nulls(len(own), pa.int64()) if ends is None else pa.array(ends.view(np.int64)),
                        pa.array(np.full(len(own), labels[first + row], np.int32)),
                    ], ["level", "item", "ends_in", "label"])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the two models and the score on ``labelled`` (``text``, ``label`` 1 for toxic), a bounded sample.

    Spark counts the documents of each class that hold each word; the driver gets one row for each distinct
    word of the sample, and for each pair of words in two or more of its documents.  The score is fitted on evidence from which each text's own counts are taken out.
    """
    labelled = stored(with_workers(labelled))
    found = written(
        labelled.mapInArrow(_item_batches, "level string, item long, ends_in long, label int")
        .groupBy("level", "item", "ends_in").agg(*(
            F.count(F.when(F.col("label") == c, 1)).cast("int").alias(name) for c, name in ((ORDINARY, "ordinary"), (TOXIC, "toxic"))
        ))
    )
    often = (F.col("level") != "pair") | (F.col("ordinary") + F.col("toxic") >= LEAST_PAIR_DOCUMENTS)
    counts = found.where(often).select("level", "item", "ordinary", "toxic").toArrow()
    follow = found.where("level = 'pair'").groupBy("ends_in").agg(F.count("*").alias("words")).toArrow()

    def level(name: str) -> Level:
        own = counts.filter(pa.compute.equal(counts["level"], name))
        items = own["item"].to_numpy().view(np.uint64)
        order = np.argsort(items)
        return Level(items[order], np.stack([own[c].to_numpy()[order].astype(np.int64) for c in ("ordinary", "toxic")]))

    words = follow["ends_in"].to_numpy().view(np.uint64)
    followers = Followers(np.sort(words), follow["words"].to_numpy()[np.argsort(words)])
    model = ToxicityModel([level(name) for name in LEVELS], level("pair"), followers, np.zeros(1))
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            found = sent.value.evidence(batch.column("text"), labels)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch.column("label")], [*EVIDENCE, "label"])

    seen = labelled.mapInArrow(judged, ", ".join(f"{name} double" for name in EVIDENCE) + ", label int").toPandas()
    if len(seen):
        seen = seen.sort_values(["label", *EVIDENCE])
        model.weights = _calibrated(seen[[*EVIDENCE]].to_numpy(), seen["label"].to_numpy())
    else:
        model.weights = np.array([-30.0, *np.zeros(len(EVIDENCE))])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.7) for its whole ``text``."""
    sent = with_workers(docs).sparkSession.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c not in ("score", "predicted")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= TOXIC_SCORE).astype(np.int32))], [*own, "score", "predicted"]
            )

    schema = docs.select(*own).schema.add("score", T.DoubleType()).add("predicted", T.IntegerType())
    return docs.select(*own).mapInArrow(scored, schema)


def held_out() -> F.Column:
    """Whether a document's label is kept for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) after learning from ``labels`` (``doc_id``, ``toxic``).

    Labels of held-out documents are never read.  Returns ``docs`` with ``held_out``, ``score`` and ``predicted``.
    Null, blank and very long texts are scored like others; without any label every score is 0.
    """
    model = fit_toxicity(labelled_texts(docs, labels.where(~held_out()), "toxic", most_labelled))
    return score_toxicity(docs.withColumn("held_out", held_out()), model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity_scores(docs, read_table(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")
