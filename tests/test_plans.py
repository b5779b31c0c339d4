"""Physical plans: pruned scans, keyed windows and shuffles, no Python in relational jobs."""

import contextlib
import io

from tillroll.operators import cleaning, marts, warehouse
from tillroll.plans.context import JobContext
from tillroll.sources.tables import InputTables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_customer_mart_reads_only_needed_columns(spark, data_root):
    fact = JobContext(spark, f"{data_root}/sf0.001").fact
    plan = plan_of(marts.customer_rfm(fact, "2025-01-01"))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "description" not in schema and "stockcode" not in schema and "country" not in schema
    assert "partial_max" in plan or "partial_sum" in plan


def test_no_python_in_dimensions_and_audits(spark, data_root):
    ctx = JobContext(spark, f"{data_root}/sf0.001")
    for df in (warehouse.build_dim_customer(ctx.fact), warehouse.orphan_facts(ctx.fact, ctx.products)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_cleaning_pushes_null_checks_to_the_scan(spark, data_root):
    raw = InputTables(spark, f"{data_root}/sf0.001").invoice_lines()
    plan = cleaning.clean_transactions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(customer_id)" in plan[plan.index("PushedFilters"):]
