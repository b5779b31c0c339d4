"""What customers buy after what: frequent sequences over all their purchases."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import min_count_for
from tillroll.session import reliable_checkpoint

#: Codes that a sequence may hold: more than any history has, so that no sequence is cut.
LONGEST = 2**31 - 1


def mine_purchase_sequences(fact: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Sequences of two or more steps that at least ``min_support`` of all customers follow.

    A customer's history is the set of codes of each day with purchases, in order.  They follow a sequence if each of
    its steps lies within the set of a later day than the step before.  Returns ``steps`` (each sorted),
    ``customers`` and ``support``.  Codes too rare for any sequence are left out before histories are put together.
    """
    bought = fact.select("customer_id", "invoice_date", "stock_code").distinct()
    total = fact.select("customer_id").distinct().count()
    least = min_count_for(min_support, total) if total else 1
    common = bought.groupBy("stock_code").agg(F.countDistinct("customer_id").alias("buyers")).where(F.col("buyers") >= least)
    days = bought.join(common, "stock_code", "left_semi").groupBy("customer_id", "invoice_date").agg(F.collect_list("stock_code").alias("codes"))
    histories = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("invoice_date", "codes"))).alias("days"))
    # Mining goes over the histories several times; stored, they are put together from the lines once.
    histories = reliable_checkpoint(histories.select(F.col("days.codes").alias("sequence")))
    share = (max(least, 1) - 0.5) / max(1, histories.count())
    found = PrefixSpan(minSupport=share, maxPatternLength=LONGEST, sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    return found.where(F.size("sequence") >= 2).select(
        F.transform("sequence", lambda step: F.array_sort(step)).alias("steps"), F.col("freq").alias("customers"), (F.col("freq") / F.lit(float(total or 1))).alias("support")
    )
