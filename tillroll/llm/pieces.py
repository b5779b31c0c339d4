"""Encoding text as SentencePiece ids, and decoding it again without loss.

A text's spaces mark where words begin.  The distinct marked words of a batch are sorted, which lays them out
as a trie in depth-first order: each word continues the best segmentation of the prefix that it shares with the
one before.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import read_table, with_workers

MODEL_FILE = "piece_bpe_32k.model"
#: A word with the spaces before it.  No piece holds line breaks or tabs, so these stand alone.
_MARKED_WORD = re.compile(r" *[^ \n\r\t]+| +|[\n\r\t]")
#: Log-likelihood of a byte of a character that the vocabulary lacks.
_BYTE_SCORE = -20.0
#: Words whose ids a task remembers.
_REMEMBERED = 600_000
_BATCH_ROWS = 500


@dataclass
class Vocabulary:
    """Pieces with their id and log-likelihood, spaces written as spaces, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    def __post_init__(self) -> None:
        #: Every ending of a piece, with the piece's id and score where it is one itself.
        self.endings = dict.fromkeys(piece[at:] for piece in self.pieces for at in range(len(piece))) | self.pieces
        self.texts = {piece_id: piece.encode() for piece, (piece_id, _) in self.pieces.items()}
        self.texts |= {piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)}
        self.remembered: dict[str, tuple[int, ...]] = {}

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Vocabulary of a SentencePiece model with byte pieces.

        A model that gives merge ranks instead of log-likelihoods gets those that Zipf's law gives the ranks.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [
            i for i in range(model.vocab_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        scores = {i: model.get_score(i) for i in plain}
        if all(score == int(score) for score in scores.values()):
            scores = {i: -math.log(10 - score) for i, score in scores.items()}
        pieces = {model.id_to_piece(i).replace("\u2581", " "): (i, scores[i]) for i in plain}
        return cls(pieces, [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Most likely pieces of each word; in sorted order, scores of shared prefixes are computed once."""
        before, best, last = "", [0.0], [(0, ())]
        ending, unknown = self.endings.get, ()
        for word in words:
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del best[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, step, start = -math.inf, None, end - 1
                while start >= 0 and (piece := ending(word[start:end], unknown)) != unknown:
                    if piece and best[start] + piece[1] > top:
                        top, step = best[start] + piece[1], (start, (piece[0],))
                    start -= 1
                if word[end - 1] not in self.pieces:
                    values = word[end - 1].encode()
                    if best[end - 1] + _BYTE_SCORE * len(values) > top:
                        top, step = best[end - 1] + _BYTE_SCORE * len(values), (end - 1, tuple(self.byte_ids[v] for v in values))
                best.append(top)
                last.append(step)
            before, at, steps = word, len(word), []
            while at:
                at, ids = last[at]
                steps.append(ids)
            yield word, tuple(i for ids in reversed(steps) for i in ids)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; one space is put before a text that isn't empty, as a mark of its first word."""
        split = [_MARKED_WORD.findall(f" {text}") if text else [] for text in texts]
        if len(self.remembered) > _REMEMBERED:
            self.remembered.clear()
        self.remembered.update(self.encode_words(sorted({word for words in split for word in words} - self.remembered.keys())))
        return [list(chain.from_iterable(map(self.remembered.__getitem__, words))) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode()[1:]


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (pieces of the whole ``text``) and ``restored`` (whether they decode to the same text).

    A null or empty text has no ids.  Characters that the vocabulary lacks become bytes, so any text comes
    back exactly.  Columns of ``docs`` with these two names are replaced.  Only the driver reads the model file.
    """
    sent = with_workers(docs).sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model()))
    own = [c for c in docs.columns if c not in ("ids", "restored")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                part = batch.slice(start, _BATCH_ROWS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = sent.value.encode(texts)
                restored = [sent.value.decode(i) == text for i, text in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))
                )
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(restored)], [*own, "ids", "restored"])

    schema = docs.select(*own).schema.add("ids", T.ArrayType(T.IntegerType())).add("restored", T.BooleanType())
    return docs.select(*own).mapInArrow(encoded, schema)


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` decoded from its ``ids``; null ids give an empty text."""
    sent = with_workers(encoded).sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model()))
    own = [c for c in encoded.columns if c != "text"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sent.value.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*own, "text"])

    return encoded.select(*own).mapInArrow(decoded, encoded.select(*own).schema.add("text", T.StringType()))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")
