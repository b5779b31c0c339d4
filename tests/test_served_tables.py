"""Segment marts, the search for a number of segments, and served forecasts agree with what they come from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.plans import jobs
from tillroll.sources.tables import RAW_COLUMNS, read_raw_lines


def test_segment_marts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = {r.customer_id: (r.segment, r.segment_label) for r in jobs.segment_customers_job(spark, folder).collect()}
    customers = {r.customer_id for r in jobs.build_customer_rfm_job(spark, folder).collect()}
    assert stored.keys() == customers and len(set(stored.values())) == 4 == len({label for _, label in stored.values()})
    served = jobs.serve_segments_job(spark, folder).collect()
    assert [r.customer_id for r in served] == sorted(customers)[:100]
    assert {r.customer_id: (r.segment, r.segment_label) for r in jobs.assign_segments_job(spark, folder).collect()} == stored


def test_served_forecasts_are_parts_of_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    bounds = sorted(jobs.forecast_intervals_job(spark, folder).collect())
    days = [r.ds for r in bounds]
    assert len(set(days)) == len(days) and all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in bounds)
    assert jobs.forecast_tail_job(spark, folder).collect() == bounds[-5:]
    assert [tuple(r) for r in jobs.serve_forecast_job(spark, folder).collect()] == [tuple(r)[:2] for r in bounds[:-31:-1]]
    future = sorted(jobs.revenue_forecast_job(spark, folder, horizon=30).collect())
    assert [r.ds for r in future] == days[-30:] and future[-1].ds - future[0].ds == dt.timedelta(days=29)
    assert [r.yhat for r in future] == pytest.approx([r.yhat for r in bounds[-30:]])


def test_exports_with_typed_cells_are_refused(spark, scratch_dir):
    cells = spark.range(1).select(*(F.lit("1").alias(c) for c in RAW_COLUMNS))
    cells.withColumnRenamed("customer_id", " Customer ID").write.parquet(f"{scratch_dir}/text")
    assert read_raw_lines(spark, f"{scratch_dir}/text").first().customer_id == "1"
    cells.withColumn("price", F.lit(1.5)).write.parquet(f"{scratch_dir}/typed")
    with pytest.raises(ValueError, match="price"):
        read_raw_lines(spark, f"{scratch_dir}/typed")
