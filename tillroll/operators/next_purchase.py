"""When customers buy again, from a survival regression that counts open waits as such."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Waits after which a customer's own mean wait counts as much as everyone's.
WAITS_TO_TRUST = 5
FEATURES = ["own_wait", "trust", "days_bought"]


def purchase_waits(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every wait between two days with purchases of a customer up to ``cutoff``, and the one still open then.

    ``days`` is its length, ``closed`` 1 if a purchase ended it, and the features say what was known when it began: the
    log of the customer's mean wait so far, trusted the more the more waits there were, and the days with purchases.
    """
    own = Window.partitionBy("customer_id").orderBy("day")
    days = fact.where(F.col("invoice_date") <= F.lit(cutoff)).select("customer_id", F.col("invoice_date").alias("day")).distinct()
    ended = F.lead("day").over(own)
    known = days.select(
        "customer_id", F.coalesce(ended, F.lit(cutoff)).alias("end"), "day", F.when(ended.isNull(), 0.0).otherwise(1.0).alias("closed"),
        (F.row_number().over(own) - 1).alias("waits"), F.datediff("day", F.min("day").over(own)).alias("span"),
    )
    trust = F.col("waits") / (F.col("waits") + WAITS_TO_TRUST)
    return known.select(
        "customer_id", F.datediff("end", "day").cast("double").alias("days"), "closed", trust.alias("trust"),
        F.when(F.col("waits") > 0, trust * F.log(F.col("span") / F.col("waits"))).otherwise(0.0).alias("own_wait"),
        F.log1p("waits").alias("days_bought"),
    )


def predict_next_purchase(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """For every customer with a purchase up to ``cutoff``: ``buy_30``, ``buy_90`` and ``median_days``.

    Waits follow a Weibull distribution whose scale depends on the customer (accelerated failure time).  The
    probabilities are those of a purchase within 30 and 90 days after the cutoff, given how long the customer has
    waited already, and ``median_days`` is when it reaches one half.  Where no wait has ended yet there
    is nothing to learn from: the probabilities are 0 and the median null.
    """
    waits = purchase_waits(fact, cutoff).persist()
    current = waits.where("closed = 0")
    if waits.where("closed = 1").isEmpty():
        nothing = F.lit(0.0)
        return current.select("customer_id", nothing.alias("buy_30"), nothing.alias("buy_90"), F.lit(None).cast("double").alias("median_days"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(waits.where("days > 0"))
    model = AFTSurvivalRegression(labelCol="days", censorCol="closed", maxIter=200).fit(vectors)
    waits.unpersist()
    scale = F.exp(F.lit(float(model.intercept)) + sum(F.lit(float(c)) * F.col(f) for c, f in zip(model.coefficients, FEATURES)))
    shape = 1 / float(model.scale)
    hazard = lambda days: F.pow(days / F.col("scale"), F.lit(shape))

    def chance(within: int) -> Column:
        return 1 - F.exp(hazard(F.col("days")) - hazard(F.col("days") + within))

    median = F.col("scale") * F.pow(hazard(F.col("days")) + F.log(F.lit(2.0)), F.lit(1 / shape)) - F.col("days")
    return current.withColumn("scale", scale).select(
        "customer_id", chance(30).alias("buy_30"), chance(90).alias("buy_90"), F.when(median < float("inf"), median).alias("median_days")
    )
