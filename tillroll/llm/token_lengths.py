"""Exact token counts of a corpus for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, with_workers

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space, as the pattern's ``\\s`` knows it, that are too long for it: trying their ends one by one, it runs out of stack.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def count_tokens(encoding, text: str) -> int:
    """Number of tokens of ``text``.

    Of a long run of white space, the pattern makes one piece, without the last character if other text follows.
    Such pieces are encoded as they are, and the texts around them by the pattern, so the count is the same.
    """
    total = start = 0
    for run in LONG_SPACES.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()]))
        total += len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def token_counts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Number of byte-pair tokens (``n_tokens``) of each row's whole ``text``; 0 for a null.

    ``rank_file`` lists the vocabulary, by default one in the folder that TOKENIZER_DIR names.  Only the
    driver reads it.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sent = with_workers(docs).sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            counts = [count_tokens(encoding, text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(counted, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """For each length that occurs in ``counts`` (``n_tokens``), what a context limit of that length means.

    Returns ``n_tokens``, ``documents`` of that length, ``documents_from`` and ``tokens_from`` (documents of at
    least that length, and their tokens), ``tokens_within`` (all tokens after cutting each document to the
    limit) and ``share_within`` (documents that fit whole).  The first row's ``tokens_from`` is the corpus total.

    Rows meet in one task only after counting: one for each distinct length, which the longest text bounds.
    An empty table gives no row.
    """
    lengths = counts.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.col("n_tokens").desc())
    total = Window.partitionBy()
    words = F.col("n_tokens") * F.col("documents")
    return lengths.select(
        "n_tokens", "documents",
        F.sum("documents").over(longer).alias("documents_from"), F.sum(words).over(longer).alias("tokens_from"),
        F.sum(words).over(total).alias("all_tokens"), F.sum("documents").over(total).alias("all_documents"),
    ).select(
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_within"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")).alias("share_within"),
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-length histogram of all documents."""
    return length_histogram(token_counts(read_table(spark, data_dir, "documents")))
