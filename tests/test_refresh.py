"""The full refresh resumes after a stop, in both the full and the incremental variant."""

from pyspark.sql import functions as F

from tillroll.operators import cleaning, warehouse
from tillroll.plans import refresh
from tillroll.sources.tables import InputTables
from tillroll.sources.warehouse import Warehouse


def test_incremental_refresh_resumes_and_loads_everything(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = refresh.refresh_all(spark, data_dir, stop_after=2, incremental=True).collect()
    assert [r["step"] for r in first] == ["ingest_exports", "load_new_exports"]
    log = refresh.refresh_all(spark, data_dir, incremental=True).collect()
    assert len({r["run_id"] for r in log}) == 1
    assert [r["step"] for r in log] == [name for name, _ in refresh.INCREMENTAL_STEPS]
    wh = Warehouse.for_inputs(spark, data_dir)
    stored = wh.read("fact_sales", warehouse.STORED_FACT_SCHEMA).select(*warehouse.FACT_COLUMNS)
    raw = InputTables(spark, data_dir).invoice_lines()
    expected = warehouse.fact_rows(cleaning.clean_transactions(raw))
    assert stored.count() == expected.count()
    assert stored.agg(F.sum("quantity")).first()[0] == expected.agg(F.sum("quantity")).first()[0]


def test_incremental_refresh_then_full_one_runs_every_step(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/odd"
    # every job but the first stands in for a long one; the log decides what runs
    quick = lambda steps: [(name, lambda s, d: s.range(1)) for name, _ in steps]
    monkeypatch.setattr(refresh, "STEPS", quick(refresh.STEPS))
    monkeypatch.setattr(refresh, "INCREMENTAL_STEPS", quick(refresh.INCREMENTAL_STEPS))
    ran = lambda **how: [r["step"] for r in refresh.refresh_all(spark, data_dir, **how).collect()]
    names = lambda steps: [name for name, _ in steps]
    assert ran(incremental=True) == names(refresh.INCREMENTAL_STEPS)
    assert ran(stop_after=3) == names(refresh.STEPS)[:3]
    assert ran() == names(refresh.STEPS)
    assert ran(incremental=True) == names(refresh.INCREMENTAL_STEPS)
