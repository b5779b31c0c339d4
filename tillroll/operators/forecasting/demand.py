"""Demand forecasts for many products from zero-filled daily unit series.

The forecast for a future day is the weighted mean of the product's units on
the same weekday over its whole history, a row counting half as much as one
four weeks younger (the weighted mean of all days when that weekday has no
row).  It follows weekly cycles and recent changes, is never negative, and is a
pair of grouped aggregates and joins: products are spread over the cluster by
key with no per-product Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Age at which a day counts half.
HALF_LIFE_DAYS = 28


def weekday_profile_forecast(
    units: DataFrame,
    last_date: dt.date,
    horizon: int = 30,
    half_life: int = HALF_LIFE_DAYS,
    key: str = "stock_code",
    value: str = "units",
) -> DataFrame:
    """key, date and non-negative yhat for the ``horizon`` days after ``last_date``, for every key of ``units``."""
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(last_date), "date") / half_life)
    weighted = F.sum(weight * F.col(value)) / F.sum(weight)
    by_day = units.groupBy(key, F.dayofweek("date").alias("_dow")).agg(weighted.alias("_day_mean"))
    overall = units.groupBy(key).agg(weighted.alias("_mean"))
    keys = units.select(key).distinct()
    future = keys.select(
        key,
        F.explode(
            F.sequence(F.lit(last_date + dt.timedelta(days=1)), F.lit(last_date + dt.timedelta(days=horizon)))
        ).alias("date"),
    ).withColumn("_dow", F.dayofweek("date"))
    out = future.join(by_day, [key, "_dow"], "left").join(overall, key, "left")
    yhat = F.greatest(F.coalesce("_day_mean", "_mean", F.lit(0.0)), F.lit(0.0)).cast("double")
    return out.select(key, "date", yhat.alias("yhat"))
