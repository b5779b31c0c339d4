"""Who buys in which periods, estimated from a small mart of daily customer sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed customers that a sketch keeps at most, as a power of two: 128 KB a day, and a relative standard error of 0.8%.
SKETCH_POWER = 14


def daily_customer_sketches(fact: DataFrame, power: int = SKETCH_POWER) -> DataFrame:
    """``date`` and ``customers``, a theta sketch of the day's distinct customers.

    Sketches of any days can be united and intersected later, without the fact.
    """
    return fact.groupBy(F.col("invoice_date").alias("date")).agg(F.theta_sketch_agg("customer_id", power).alias("customers"))


def _both_and_either(first: Column, second: Column, power: int) -> tuple[Column, Column]:
    either = F.theta_sketch_estimate(F.theta_union(first, second, power))
    both = F.theta_sketch_estimate(F.theta_intersection(first, second))
    return either, F.greatest(F.lit(0), F.least(both, either))


def active_in_both(mart: DataFrame, periods: DataFrame, power: int = SKETCH_POWER) -> DataFrame:
    """``periods`` with the estimated customers active in either and in both of two date ranges.

    ``periods`` has the columns ``first_from``, ``first_to``, ``second_from`` and ``second_to`` (dates, inclusive) and any others.
    A range without sales has no customers.  Ranges are spread over their days, so the mart is joined by date.
    """
    named = periods.withColumn("range_id", F.struct("first_from", "first_to", "second_from", "second_to"))
    ranges = named.select("range_id").distinct()
    days = ranges.select("range_id", F.explode(F.array(
        *(F.struct(F.lit(part).alias("part"), F.sequence(F.col(f"range_id.{part}_from"), F.col(f"range_id.{part}_to")).alias("days"))
          for part in ("first", "second"))
    )).alias("half")).select("range_id", "half.part", F.explode("half.days").alias("date"))
    of = lambda part: F.theta_union_agg(F.when(F.col("part") == part, F.col("customers")), power)
    sketches = days.join(mart, "date").groupBy("range_id").agg(of("first").alias("first"), of("second").alias("second"))
    either, both = _both_and_either(F.col("first"), F.col("second"), power)
    counts = sketches.select("range_id", either.alias("active_either"), both.alias("active_both"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return named.join(counts, "range_id", "left").select(*periods.columns, zero("active_either"), zero("active_both"))


def active_in_both_months(mart: DataFrame, power: int = SKETCH_POWER) -> DataFrame:
    """Estimated customers active in either and in both of every two months of the mart, the earlier month first."""
    months = mart.groupBy(F.trunc("date", "month").alias("month")).agg(F.theta_union_agg("customers", power).alias("customers"))
    last = mart.agg(F.trunc(F.max("date"), "month")).first()[0]
    later = F.filter(F.sequence("month", F.lit(last).cast("date"), F.expr("interval 1 month")), lambda month: month > F.col("month"))
    firsts = months.select(F.col("month").alias("first_month"), F.col("customers").alias("first"), F.explode(later).alias("second_month"))
    pairs = firsts.join(months.select(F.col("month").alias("second_month"), F.col("customers").alias("second")), "second_month")
    either, both = _both_and_either(F.col("first"), F.col("second"), power)
    return pairs.select("first_month", "second_month", either.alias("active_either"), both.alias("active_both"))
