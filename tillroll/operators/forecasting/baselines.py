"""Naive and seasonal naive forecasts, written as joins and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def naive_forecast(
    series: DataFrame, keys: list[str], horizon: int = 30, value: str = "revenue", date: str = "date"
) -> DataFrame:
    """Repeat each series' last value for the ``horizon`` calendar days after its last date."""
    last = series.groupBy(*keys).agg(F.max(date).alias("_last"), F.max_by(value, date).alias("_value"))
    steps = last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        *keys,
        F.col("step").cast("int"),
        F.date_add("_last", F.col("step")).alias(date),
        F.col("_value").cast("double").alias("yhat"),
    )


def seasonal_naive_forecast(
    series: DataFrame,
    keys: list[str],
    horizon: int = 30,
    period: int = 7,
    value: str = "revenue",
    date: str = "date",
) -> DataFrame:
    """Repeat each series' last ``period`` rows (fewer if shorter), oldest first, over the horizon.

    Step s (1..horizon) falls on last date + s days and takes the value of row
    ((s - 1) mod p) + 1 of the season.  Rows, not days, make the season.
    """
    single = not keys
    if single:
        series = series.withColumn("_series", F.lit(0))
        keys = ["_series"]
    newest_first = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    season = (
        series.withColumn("_back", F.row_number().over(newest_first))
        .where(F.col("_back") <= period)
    )
    sizes = season.groupBy(*keys).agg(F.count(F.lit(1)).alias("_p"), F.max(date).alias("_last"))
    season = season.join(sizes, keys)
    season = season.select(*keys, (F.col("_p") - F.col("_back") + 1).alias("_pos"), F.col(value).alias("_value"))
    steps = sizes.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "_pos", F.pmod(F.col("step") - 1, F.col("_p")) + 1
    )
    out = steps.join(season, [*keys, "_pos"]).select(
        *keys,
        F.col("step").cast("int"),
        F.date_add("_last", F.col("step")).alias(date),
        F.col("_value").cast("double").alias("yhat"),
    )
    return out.drop("_series") if single else out
