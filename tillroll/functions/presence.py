"""Telling cheaply which rows can't have a match, so that a join or a grouping need not shuffle them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that keys are hashed to.  The 64-bit words of set bits are broadcast: at most a million rows, however many keys there are.
PLACES = 1 << 26


def with_match_flag(rows: DataFrame, keys: list[str], wanted: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false only where the values of ``keys`` don't occur in ``wanted``.

    Every key of ``wanted`` sets the bit that it is hashed to.  Rows whose bit was set by another key are flagged too, so
    flagged rows still need the exact join or grouping.  Nulls count as equal.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    return found.withColumn(flag, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def possible_matches(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """The rows whose ``keys`` may occur in ``wanted``, with few others."""
    return with_match_flag(rows, keys, wanted, "_match").where("_match").drop("_match")
