"""Market-basket mining: frequent item sets and cross-sell rules.

Baskets are the distinct items of each invoice (``collect_set`` with map-side
combining, so even a very large invoice is assembled from partial sets).

Frequent item sets are mined level by level (Apriori) on bitmaps.  Each
piece of up to some ten thousand baskets keeps one bit per basket for every
frequent item, and a set's baskets are the bitwise AND of its items' bits.  The
pieces stay where they are: every level sends its candidate sets to them, and
only the sets' counts are shuffled.

The frequent items and candidate sets pass through the driver.  Their number
does not grow with the number of baskets: each item lies in at least
``min_support`` of all baskets, so there are at most (mean basket size) /
``min_support`` of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import item_bitmaps, lists_with_all
from tillroll.session import reliable_checkpoint, ship_package

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]
ITEMSET_SCHEMA = "items array<string>, freq bigint, support double"
RULE_SCHEMA = "antecedent array<string>, consequent array<string>, confidence double, lift double, support double"

# Candidate sets that meet a piece of the bitmaps in one row.
SETS_PER_BLOCK = 100_000


def invoice_baskets(fact: DataFrame, item: str = "description") -> DataFrame:
    """One row per invoice with the set of its distinct non-null items."""
    return (
        fact.where(F.col(item).isNotNull())
        .groupBy("invoice_no")
        .agg(F.collect_set(item).alias("items"))
    )


def category_baskets(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets of product categories: each line's code mapped to its catalogue category.

    Lines whose code is not in the catalogue are left out, and invoices left
    without any item form no basket.
    """
    categorised = fact.select("invoice_no", "stock_code").join(
        products.select("stock_code", "category"), "stock_code"
    )
    return invoice_baskets(categorised, "category")


def min_count_for(min_support: float, n: int) -> int:
    """Smallest basket count c with c / n >= min_support, evaluated as the support itself is."""
    c = max(int(math.floor(min_support * n)) - 1, 0)
    while c / n < min_support:
        c += 1
    return c


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Item sets (sorted) in at least ``min_support`` of the baskets, with basket count and support.

    The baskets are cached while the levels are counted; the result holds only
    the frequent sets, so the cache is released before returning.
    """
    cached = baskets.persist()
    try:
        return _frequent_itemsets(cached, min_support)
    finally:
        cached.unpersist()


def _frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    spark = baskets.sparkSession
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    min_count = min_count_for(min_support, n)
    singles = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= min_count)
        .orderBy("item")
        .collect()
    )
    if not singles:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    vocab = [r["item"] for r in singles]
    levels = [spark.createDataFrame([([i], r["freq"]) for i, r in enumerate(singles)], "codes array<int>, freq long")]
    pieces = basket_pieces(baskets, vocab).persist()
    while not levels[-1].isEmpty():
        levels.append(reliable_checkpoint(supported(candidates(levels[-1]), pieces, len(levels) + 1, min_count)))
    pieces.unpersist()
    found = levels[0]
    for longer in levels[1:]:
        found = found.unionByName(longer)
    names = F.array(*map(F.lit, vocab))
    return found.select(
        F.array_sort(F.transform("codes", lambda code: F.get(names, code))).alias("items"), "freq", (F.col("freq") / F.lit(float(n))).alias("support")
    )


def basket_pieces(baskets: DataFrame, vocab: list[str]) -> DataFrame:
    """Pieces of the baskets: the number of 64-bit ``words`` per item, and the ``bits`` of all items of ``vocab``."""

    def build(batches):
        items = pa.array(vocab, pa.string())
        for batch in batches:
            if batch.num_rows:
                bitmaps = item_bitmaps(batch["items"], items)
                yield pa.RecordBatch.from_pydict({"words": pa.array([bitmaps.shape[1]], pa.int32()), "bits": [bitmaps.tobytes()]})

    ship_package(baskets.sparkSession)
    return baskets.select("items").mapInArrow(build, "words int, bits binary")


def candidates(level: DataFrame) -> DataFrame:
    """Sets of one more code than the frequent sets of ``level``: two of them that differ in their last code only, united."""
    split = level.select(F.slice("codes", 1, F.size("codes") - 1).alias("start"), F.element_at("codes", -1).alias("last"))
    joined = split.join(split.select("start", F.col("last").alias("next")), "start").where(F.col("last") < F.col("next"))
    return joined.select(F.concat("start", F.array("last", "next")).alias("codes"))


def supported(sets: DataFrame, pieces: DataFrame, size: int, min_count: int) -> DataFrame:
    """The ``codes`` of ``sets``, ``size`` each, that lie together in ``min_count`` baskets or more, with their number as ``freq``."""
    block = F.pmod(F.xxhash64("codes"), F.lit(sets.count() // SETS_PER_BLOCK + 1)).alias("block")
    blocks = sets.groupBy(block).agg(F.flatten(F.collect_list("codes")).alias("codes"))

    def count(batches):
        found = {}
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                codes = batch["codes"][i].values.to_numpy().reshape(-1, size)
                bitmaps = np.frombuffer(batch["bits"][i].as_buffer(), np.uint64).reshape(-1, batch["words"][i].as_py())
                freq = np.concatenate([np.bitwise_count(common).sum(axis=1, dtype=np.int64) for common in lists_with_all(bitmaps, codes)])
                found[block] = (codes, found[block][1] + freq if block in found else freq)
        for codes, freq in found.values():
            held = freq > 0
            flat = pa.array(codes[held].ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, size, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([lists, pa.array(freq[held])], ["codes", "freq"])

    counts = pieces.crossJoin(F.broadcast(blocks)).mapInArrow(count, "codes array<int>, freq long")
    return counts.groupBy("codes").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= min_count)


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> {c} for every frequent set Z of two or more items and c in Z, X = Z without c.

    confidence = freq(Z) / freq(X), lift = confidence / support({c}), support = freq(Z) / N.
    X and {c} are frequent whenever Z is, so both lookups are equi-joins on the item-set table.
    """
    whole = itemsets.where(F.size("items") >= 2).select(
        "items", F.col("freq").alias("freq_z"), F.explode("items").alias("c")
    )
    whole = whole.select(
        F.array_sort(F.array_except("items", F.array("c"))).alias("antecedent"), "c", "freq_z"
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("c"), (F.col("freq") / F.lit(float(n_baskets))).alias("support_c")
    )
    rules = whole.join(antecedents, "antecedent").join(singles, "c")
    confidence = F.col("freq_z") / F.col("freq_x")
    out = rules.select(
        "antecedent",
        F.array("c").alias("consequent"),
        confidence.alias("confidence"),
        (confidence / F.col("support_c")).alias("lift"),
        (F.col("freq_z") / F.lit(float(n_baskets))).alias("support"),
    )
    return out.where(F.col("confidence") >= F.lit(min_confidence))


def association_rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> {c} with the support of X and c together, confidence and lift; antecedents sorted."""
    cached = baskets.persist()
    try:
        n = cached.count()
        if n == 0:
            return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
        return rules_from_itemsets(_frequent_itemsets(cached, min_support), n, min_confidence)
    finally:
        cached.unpersist()


def top_rules(rules: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` rules with the highest lift (nulls last), ties by antecedent then consequent."""
    return rules.orderBy(F.col("lift").desc_nulls_last(), "antecedent", "consequent").limit(limit)


def rules_for_item(rules: DataFrame, item: str, limit: int = 20) -> DataFrame:
    """Rules whose antecedent contains ``item``, highest lift first."""
    return top_rules(rules.where(F.array_contains("antecedent", item)), limit)


def most_supported_item(baskets: DataFrame) -> str | None:
    """The item in the most baskets (smallest text on a tie)."""
    row = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .count()
        .orderBy(F.col("count").desc(), "item")
        .first()
    )
    return None if row is None else row["item"]
