"""Products to suggest to each customer, from cross-sell rules and what they have bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bitmaps import SETS_AT_A_TIME, item_bitmaps, lists_with_all
from tillroll.session import ship_package

MOST_SUGGESTED = 10
SUGGESTION_SCHEMA = "customer_id long, rank int, stock_code string, confidence double"


def recommend_to_customers(fact: DataFrame, rules: DataFrame, limit: int = MOST_SUGGESTED) -> DataFrame:
    """Up to ``limit`` products per customer, those of the most confident rules first.

    ``rules`` are rules between stock codes.  A rule applies to customers who
    have bought its whole antecedent, on whatever invoices, and never its
    consequent.  Ties go to the smaller stock code; customers without an
    applying rule have no row.

    All rules are sent to all tasks, since their number does not grow with
    sales.  Each task looks them up for thousands of customers at once, on
    bitmaps of the customers who bought a product.
    """
    listed = rules.select("antecedent", F.col("consequent")[0].alias("suggested"), "confidence").orderBy(F.col("confidence").desc()).collect()
    if not listed:
        return fact.sparkSession.createDataFrame([], SUGGESTION_SCHEMA)
    in_rules = rules.select(F.explode(F.concat("antecedent", "consequent")).alias("stock_code")).distinct()
    names = [row.stock_code for row in in_rules.orderBy("stock_code").collect()]
    sent = fact.sparkSession.sparkContext.broadcast((names, rules_by_suggestion(names, listed)))

    def suggest(batches):
        names, suggestions = sent.value
        products, codes = pa.array(names, pa.string()), np.array([code for code, _, _ in suggestions])
        for batch in batches:
            bitmaps = item_bitmaps(batch["products"], products)
            best = np.zeros((batch.num_rows, len(suggestions)))
            for i, (code, antecedents, confidence) in enumerate(suggestions):
                best[:, i] = highest_confidence(bitmaps, code, antecedents, confidence)[: batch.num_rows]
            order = np.argsort(-best, axis=1, kind="stable")[:, :limit]
            top = np.take_along_axis(best, order, axis=1)
            row, rank = np.nonzero(top)
            yield pa.RecordBatch.from_arrays(
                [batch["customer_id"].take(pa.array(row)), pa.array(rank.astype(np.int32) + 1),
                 products.take(pa.array(codes[order[row, rank]])), pa.array(top[row, rank])],
                ["customer_id", "rank", "stock_code", "confidence"],
            )

    ship_package(fact.sparkSession)
    bought = fact.join(F.broadcast(in_rules), "stock_code", "left_semi").groupBy("customer_id").agg(F.collect_set("stock_code").alias("products"))
    return bought.mapInArrow(suggest, SUGGESTION_SCHEMA)


def rules_by_suggestion(names: list[str], listed: list) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per suggested product, in the order of ``names``: its number, and the antecedents and confidences of its rules in the order of ``listed``."""
    number = {name: i for i, name in enumerate(names)}
    longest = max(len(rule.antecedent) for rule in listed)
    found: dict[int, list] = {}
    for rule in listed:
        antecedent = [number[item] for item in rule.antecedent]
        found.setdefault(number[rule.suggested], []).append((antecedent + [-1] * (longest - len(antecedent)), rule.confidence))
    return [(code, *map(np.array, zip(*found[code]))) for code in sorted(found)]


def highest_confidence(bitmaps: np.ndarray, suggested: int, antecedents: np.ndarray, confidence: np.ndarray) -> np.ndarray:
    """Per customer the confidence of the first rule that applies, 0 if none does; rules come by falling confidence."""
    best = np.zeros(bitmaps.shape[1] * 64)
    left = ~bitmaps[suggested]
    for i, common in enumerate(lists_with_all(bitmaps, antecedents)):
        applying = np.unpackbits((common & left).view(np.uint8), axis=1, bitorder="little")
        first = applying.argmax(axis=0)
        new = applying[first, np.arange(len(best))].astype(bool) & (best == 0)
        best[new] = confidence[i * SETS_AT_A_TIME + first[new]]
    return best
