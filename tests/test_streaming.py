"""Streams over landed export files end equal to the batch marts, across a restart."""

import os

from pyspark.sql import functions as F

from tillroll.operators import cleaning, marts, warehouse
from tillroll.sources.tables import InputTables
from tillroll.streaming import ingest


def _sorted(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_streams_survive_restart(spark, data_root, scratch_dir):
    raw = InputTables(spark, f"{data_root}/odd").invoice_lines()
    # Split the lines into four landed files by a hash of the invoice, so that
    # invoices and days recur across files.
    landing = os.path.join(scratch_dir, "landing")
    raw.limit(0).write.parquet(landing)
    parts = [raw.where(F.pmod(F.xxhash64("invoice", "stockcode"), F.lit(4)) == i) for i in range(4)]
    run = os.path.join(scratch_dir, "run")

    def start_all():
        return [
            ingest.start_fact_ingest(ingest.raw_line_stream(spark, landing), f"{run}/fact", f"{run}/ck_fact"),
            ingest.start_daily_sales(ingest.raw_line_stream(spark, landing), f"{run}/daily", f"{run}/ck_daily"),
            ingest.start_customer_rfm(ingest.raw_line_stream(spark, landing), f"{run}/rfm", f"{run}/ck_rfm"),
        ]

    queries = start_all()
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(landing)
        for q in queries:
            q.processAllAvailable()
        if i == 1:
            for q in queries:
                q.stop()
            queries = start_all()
    for q in queries:
        q.processAllAvailable()
        q.stop()

    fact = warehouse.fact_rows(cleaning.clean_transactions(raw))
    assert _sorted(spark.read.parquet(f"{run}/fact").collect()) == _sorted(fact.collect())
    assert _sorted(ingest.read_daily_sales_mart(spark, f"{run}/daily").collect()) == _sorted(
        marts.daily_sales(fact).collect()
    )
    assert _sorted(ingest.read_customer_rfm_mart(spark, f"{run}/rfm", "2025-01-01").collect()) == _sorted(
        marts.customer_rfm(fact, "2025-01-01").collect()
    )


def test_replayed_batch_is_not_counted_twice(spark, data_root, scratch_dir):
    raw = InputTables(spark, f"{data_root}/sf0.001").invoice_lines()
    changes = ingest.daily_changes(ingest.fact_stream(raw))
    ingest.write_daily_changes(changes, 0, scratch_dir)
    ingest.write_daily_changes(changes, 0, scratch_dir)
    got = ingest.read_daily_sales_mart(spark, scratch_dir).collect()
    assert _sorted(got) == _sorted(marts.daily_sales(warehouse.fact_rows(cleaning.clean_transactions(raw))).collect())


def test_replayed_batch_of_customers_is_not_counted_twice(spark, data_root, scratch_dir):
    raw = InputTables(spark, f"{data_root}/sf0.001").invoice_lines()
    changes = ingest.customer_changes(ingest.fact_stream(raw))
    ingest.write_customer_changes(changes, 0, scratch_dir)
    ingest.write_customer_changes(changes, 0, scratch_dir)
    got = ingest.read_customer_rfm_mart(spark, scratch_dir, "2025-01-01").collect()
    fact = warehouse.fact_rows(cleaning.clean_transactions(raw))
    assert _sorted(got) == _sorted(marts.customer_rfm(fact, "2025-01-01").collect())
