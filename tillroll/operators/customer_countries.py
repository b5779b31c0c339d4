"""The countries that customers have had over time, and the sales in each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.aggregates import money_units, sum_of_units
from tillroll.functions.parsing import strip_unicode


def customer_country_history(fact: DataFrame) -> DataFrame:
    """One row per customer and unbroken period of one country, with the revenue dated within it.

    Country text counts trimmed and in upper case; where a customer's lines of one day differ, the greatest text wins.
    A period runs from its first day with lines to the day before the next one, or on (null) for the last.  All of
    a customer's revenue in a period is credited to its country, whatever the single line says.

    Lines are first summed per customer and day, so a customer with very many lines brings at most a row a day.
    """
    days = fact.groupBy("customer_id", F.col("invoice_date").alias("day")).agg(
        F.max(F.upper(strip_unicode("country"))).alias("country"), F.sum(money_units("total_amount")).alias("units")
    )
    order = Window.partitionBy("customer_id").orderBy("day")
    moved = (F.row_number().over(order) == 1) | ~F.col("country").eqNullSafe(F.lag("country").over(order))
    numbered = days.withColumn("moved", moved.cast("int")).withColumn("period", F.sum("moved").over(order))
    periods = numbered.groupBy("customer_id", "period").agg(
        F.min("day").alias("valid_from"), F.first("country").alias("country"), sum_of_units("units").alias("revenue")
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return periods.select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "country", "revenue")


def with_valid_country(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` (``customer_id``, ``invoice_date``) with ``valid_country``, the customer's country of that day.

    A day before a customer's first period, or a customer without one, has none.  Each day is looked up once for all
    its lines, in its customer's few periods.
    """
    days = lines.select("customer_id", "invoice_date").distinct()
    valid = days.join(history.select("customer_id", "valid_from", "valid_to", "country"), "customer_id").where(
        (F.col("invoice_date") >= F.col("valid_from")) & (F.col("invoice_date") <= F.coalesce("valid_to", "invoice_date"))
    )
    found = valid.select("customer_id", "invoice_date", F.col("country").alias("valid_country"))
    return lines.join(found, ["customer_id", "invoice_date"], "left")
