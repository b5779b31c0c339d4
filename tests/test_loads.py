"""Incremental loads, merges, staging and JSON output are repeatable and lose nothing."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, warehouse
from tillroll.sources.exports import stage_exports, to_json_records, write_json_records
from tillroll.sources.tables import InputTables
from tillroll.sources.warehouse import Warehouse


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_incremental_load_in_steps_equals_full_load(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    raw, exports = inputs.invoice_lines(), inputs.line_exports()
    wh = Warehouse(spark, scratch_dir)
    first = warehouse.incremental_fact_load(wh, raw, exports, "fact", max_exports=1)
    assert 0 < first.count() < raw.count()
    warehouse.incremental_fact_load(wh, raw, exports, "fact", max_exports=1)
    again = warehouse.incremental_fact_load(wh, raw, exports, "fact")
    full = warehouse.fact_rows(cleaning.clean_transactions(raw))
    assert _sorted(again) == _sorted(full)


def test_merge_one_by_one_equals_at_once_and_is_idempotent(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/odd")
    clean = cleaning.clean_transactions(inputs.invoice_lines())
    exports = inputs.line_exports()
    at_once = warehouse.merge_resent_invoices(Warehouse(spark, f"{scratch_dir}/a"), clean, exports, "m")
    wh = Warehouse(spark, f"{scratch_dir}/b")
    ids = [r["export_id"] for r in exports.orderBy("exported_at").collect()]
    for export_id in ids:
        warehouse.merge_resent_invoices(wh, clean.where(F.col("export_id") == export_id), exports, "m")
    twice = warehouse.merge_resent_invoices(wh, clean.where(F.col("export_id") == ids[-1]), exports, "m")
    assert _sorted(at_once) == _sorted(twice)


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_merge_rewrites_only_months_of_its_invoices(spark, scratch_dir):
    columns = "export_id long, invoice_no string, invoice_date timestamp_ntz, quantity double"
    line = lambda export, invoice, month: (export, invoice, datetime(2024, month, 5, 10), 1.0)
    exports = spark.createDataFrame([(n, datetime(2024, 6, n)) for n in (1, 2, 3)], "export_id long, exported_at timestamp_ntz")

    def merge(*lines):
        clean = spark.createDataFrame(lines, columns).select(
            "*", *(F.lit("x").alias(c) for c in ("stock_code", "description", "country")),
            F.lit(1.0).alias("unit_price"), F.lit(1).alias("customer_id"), F.lit(1.0).alias("total_amount"),
        )
        merged = warehouse.merge_resent_invoices(Warehouse(spark, scratch_dir), clean, exports, "m")
        return sorted((r.invoice_no, r.invoice_date.month) for r in merged.collect())

    first = [line(1, "A", 1), line(1, "B", 2), line(1, "nan", 3), line(1, "C", 4)]
    assert merge(*first) == [("A", 1), ("B", 2), ("C", 4), ("nan", 3)]
    before = _files(scratch_dir)
    # B moves from February, which is left empty, to April; January and March stay as they are.
    assert merge(line(2, "B", 4), line(2, "nan", 4)) == [("A", 1), ("B", 4), ("C", 4), ("nan", 3), ("nan", 4)]
    after = _files(scratch_dir)
    same = {Path(f).parent.name for f in before if after.get(f) == before[f]}
    assert same == {"month=2024-01", "month=2024-03"}
    # An older export that arrives late changes nothing that a later one has replaced.
    assert merge(*first) == [("A", 1), ("B", 4), ("C", 4), ("nan", 3), ("nan", 4)]


def test_folders_grow_with_loads_not_exports(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    raw, exports = inputs.invoice_lines(), inputs.line_exports()
    wh = Warehouse(spark, scratch_dir)
    for most in (1, None, None):
        warehouse.incremental_fact_load(wh, raw, exports, "fact", max_exports=most)
        stage_exports(wh, raw, exports, "raw", max_exports=most)
    for table in ("fact", "raw"):
        assert {f.name for f in Path(scratch_dir, table).iterdir() if f.is_dir()} == {"load_id=0", "load_id=1"}


def test_load_stopped_before_its_log_is_replaced(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    raw, exports = inputs.invoice_lines(), inputs.line_exports()
    wh = Warehouse(spark, scratch_dir)
    unlogged = warehouse.fact_rows(cleaning.clean_transactions(raw), keep_export_id=True)
    unlogged.write.parquet(f"{wh.path('fact')}/load_id=0")
    loaded = warehouse.incremental_fact_load(wh, raw, exports, "fact")
    assert loaded.count() == unlogged.join(exports, "export_id", "left_semi").count()


def test_full_load_stopped_before_its_log_is_repaired(spark, data_root, scratch_dir, monkeypatch):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    raw, exports = inputs.invoice_lines(), inputs.line_exports()
    wh, clean = Warehouse(spark, scratch_dir), cleaning.clean_transactions(inputs.invoice_lines())
    warehouse.incremental_fact_load(wh, raw, exports, "fact", max_exports=1)
    warehouse.incremental_fact_load(wh, raw, exports, "fact")
    write = Warehouse.overwrite
    for last_written in ("fact_load_log", "fact"):

        def stopping(self, df, name, partition_by=None):
            stored = write(self, df, name, partition_by)
            if name == last_written:
                raise InterruptedError
            return stored

        monkeypatch.setattr(Warehouse, "overwrite", stopping)
        with pytest.raises(InterruptedError):
            warehouse.load_fact_sales(wh, clean, "fact")
        monkeypatch.setattr(Warehouse, "overwrite", write)
        again = warehouse.incremental_fact_load(wh, raw, exports, "fact")
        assert _sorted(again) == _sorted(warehouse.fact_rows(clean))


def test_staging_skips_staged_exports(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    raw, exports = inputs.invoice_lines(), inputs.line_exports()
    wh = Warehouse(spark, scratch_dir)
    stage_exports(wh, raw, exports, max_exports=1)
    staged = stage_exports(wh, raw, exports)
    staged_again = stage_exports(wh, raw, exports)
    assert staged.count() == raw.count() == staged_again.count()


def test_json_records_keep_nulls(spark, scratch_dir):
    df = spark.createDataFrame([(1, None, "2024-01-02")], "id long, value double, day string").withColumn(
        "day", F.to_date("day")
    )
    [record] = [json.loads(r["json"]) for r in write_json_records(df, f"{scratch_dir}/json").collect()]
    assert record == {"id": 1, "value": None, "day": "2024-01-02"}
    assert json.loads(to_json_records(df).first()["json"]) == record


def test_materialize_a_mart_from_sql(spark, data_root, scratch_dir):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, scratch_dir)
    warehouse.load_fact_sales(wh, cleaning.clean_transactions(inputs.invoice_lines()))
    wh.register_views(["fact_sales"])
    query = "SELECT invoice_date AS date, COUNT(DISTINCT invoice_no) AS orders FROM fact_sales GROUP BY invoice_date"
    first = wh.materialize(query, "mart_orders").count()
    # Rebuilding replaces the table rather than adding to it.
    assert wh.materialize(query, "mart_orders").count() == first > 0


def test_tables_stored_at_the_same_time_disturb_nobody(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = wh.replace(spark.range(3), "forecast")
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda n: wh.replace(spark.range(n), "forecast"), range(4, 12)))
        list(pool.map(lambda n: wh.add_entry(spark.range(n, n + 1), "log"), range(8)))
    assert first.count() == 3 and [v.count() for v in versions] == list(range(4, 12))
    assert wh.replace(spark.range(20), "forecast").count() == wh.read("forecast").count() == 20
    assert sorted(r.id for r in wh.entries("log", spark.range(1).schema).collect()) == list(range(8))
