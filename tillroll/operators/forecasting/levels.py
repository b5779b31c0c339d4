"""Demand forecasts per product, per category and in total that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.forecasting.demand import weekday_profile_forecast

UNLISTED = "unlisted"
#: Age at which a day of a category or of the total counts half: sums are steadier than single products, so newer days say more.
SUMS_HALF_LIFE_DAYS = 14


def forecast_demand_by_level(units: DataFrame, products: DataFrame, last_date: dt.date, horizon: int = 30) -> DataFrame:
    """``level`` (product, category, total), ``name``, ``date`` and ``yhat`` for the ``horizon`` days after ``last_date``.

    ``units`` are daily units per stock code, ``products`` the catalogue; codes that it lacks are ``unlisted``.  Every level is
    forecast from its own series.  Each day, a level's forecast and the sum of those below it are averaged,
    and the forecasts below are scaled to that, the total first.  So all levels add up, and
    none is negative.
    """
    catalogue = products.select("stock_code", F.col("category"))
    listed = units.join(catalogue, "stock_code", "left").select("stock_code", "date", "units", F.coalesce("category", F.lit(UNLISTED)).alias("category"))
    category_units = listed.groupBy("category", "date").agg(F.sum("units").alias("units"))
    total_units = category_units.groupBy("date").agg(F.sum("units").alias("units")).withColumn("all", F.lit("ALL"))
    product = weekday_profile_forecast(units, last_date, horizon).join(listed.select("stock_code", "category").distinct(), "stock_code")
    category = weekday_profile_forecast(category_units, last_date, horizon, SUMS_HALF_LIFE_DAYS, "category").withColumnRenamed("yhat", "own")
    total = weekday_profile_forecast(total_units, last_date, horizon, SUMS_HALF_LIFE_DAYS, "all").select("date", F.col("yhat").alias("own_total"))
    below = product.groupBy("category", "date").agg(F.sum("yhat").alias("below"))
    middle = below.join(category, ["category", "date"]).withColumn("level", F.when(F.col("below") > 0, (F.col("own") + F.col("below")) / 2).otherwise(0.0))
    top = middle.groupBy("date").agg(F.sum("level").alias("sum")).join(total, "date").select(
        "date", F.when(F.col("sum") > 0, (F.col("own_total") + F.col("sum")) / 2 / F.col("sum")).otherwise(0.0).alias("of_total")
    )
    factors = middle.join(top, "date").select(
        "category", "date", F.when(F.col("below") > 0, F.col("level") * F.col("of_total") / F.col("below")).otherwise(0.0).alias("factor")
    )
    scaled = product.join(factors, ["category", "date"]).select("stock_code", "category", "date", (F.col("yhat") * F.col("factor")).alias("yhat"))
    levels = F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), name.alias("name"))
        for level, name in (("product", F.col("stock_code")), ("category", F.col("category")), ("total", F.lit("ALL")))
    ))).alias("at")
    return scaled.select(levels, "date", "yhat").groupBy("at", "date").agg(F.sum("yhat").alias("yhat")).select("at.level", "at.name", "date", "yhat")
