"""Probabilities that can be taken at face value, from the scores of a classifier."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` (``customer_id``, ``churned``, ``probability``) with the score as ``raw`` and a calibrated ``probability``.

    The share of ``churned`` among the ``train`` rows is fitted as a function of the score that never falls (isotonic
    regression), so the order of scores is kept up to ties.  Labels of ``test`` are not used.  Without training
    rows scores stay as they are.
    """
    scored = test.select("customer_id", "churned", F.col("probability").alias("raw"))
    if train.isEmpty():
        return scored.withColumn("probability", F.col("raw"))
    fitted = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="probability").fit(
        train.select(F.col("probability").alias("raw"), F.col("churned").cast("double").alias("label"))
    )
    bounded = F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0))
    return fitted.transform(scored).select("customer_id", "churned", "raw", bounded.alias("probability"))
