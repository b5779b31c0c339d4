"""Invariants: totals agree across marts, and partitioning does not change results."""
from pyspark.sql import functions as F

from tillroll.functions.aggregates import exact_sum
from tillroll.operators import marts
from tillroll.plans.context import JobContext
from tillroll.sources.warehouse import Warehouse


def _fact(spark, data_root):
    return JobContext(spark, f"{data_root}/odd").fact


def test_totals_agree(spark, data_root):
    fact = _fact(spark, data_root)
    total = fact.agg(F.sum("total_amount")).first()[0]
    rfm_total = marts.customer_rfm(fact, "2025-01-01").agg(F.sum("monetary")).first()[0]
    daily_total = marts.daily_sales(fact).agg(F.sum("revenue")).first()[0]
    country_total = marts.daily_sales(fact, ["country"]).agg(F.sum("revenue")).first()[0]
    for value in (rfm_total, daily_total, country_total):
        assert abs(value - total) < 1e-6 * max(1.0, abs(total))
    orders = marts.daily_sales(fact).agg(F.sum("orders")).first()[0]
    assert orders == fact.select("invoice_date", "invoice_no").distinct().count()


def test_money_sums_stay_exact_in_very_large_groups(spark):
    rows = [(8e12,), (8e12,), (8e12,), (0.1,), (0.2,), (-1e12,), (None,)]
    total = spark.createDataFrame(rows, "amount double").agg(exact_sum("amount").alias("total")).first()["total"]
    assert total == 23_000_000_000_000.3
    assert spark.createDataFrame([], "amount double").agg(exact_sum("amount").alias("total")).first()["total"] is None


def test_inputs_with_the_same_folder_name_have_their_own_warehouse(spark):
    one, other = (Warehouse.for_inputs(spark, f"/{parent}/sales") for parent in "ab")
    assert one.root != other.root and one.root == Warehouse.for_inputs(spark, "file:/a/sales/").root
    assert not one.exists("fact_sales")
