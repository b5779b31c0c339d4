"""Published tables are replaced together or not at all."""

import pytest
from pyspark.sql import functions as F
from tillroll.sources.published import PublishedTables

TABLES = {"sales": ("id BIGINT, amount DOUBLE", "id"), "buyers": ("id BIGINT, name STRING", "id")}


def test_failed_load_leaves_earlier_rows(spark):
    published = PublishedTables(spark, TABLES, "published_test")
    rows = lambda n: spark.createDataFrame([(i, float(n)) for i in range(n)], "id long, amount double")
    names = lambda new: new("sales").selectExpr("id", "concat('n', amount) AS name")
    read = lambda: [[tuple(r) for r in spark.newSession().table(f"published_test.{t}").orderBy("id").collect()] for t in TABLES]
    states = []
    for n in (2, 3, 1, 0):
        published.replace_all({"sales": lambda new: rows(n), "buyers": names})
        states.append(read())
        assert states[-1] == [[(i, float(n)) for i in range(n)], [(i, f"n{float(n)}") for i in range(n)]]
        with pytest.raises(ValueError):
            published.replace_all({"sales": lambda new: rows(5), "buyers": lambda new: int("stopped")})
        assert read() == states[-1]
    # A new application whose catalog starts empty finds the files again.
    for name in TABLES:
        spark.sql(f"DROP VIEW published_test.{name}")
        spark.sql(f"DROP TABLE published_test.{name}_slots")
    spark.sql("DROP TABLE published_test.publications")
    published.replace_all({"sales": lambda new: rows(4), "buyers": names})
    states = read()
    for name in TABLES:
        spark.sql(f"DROP VIEW published_test.{name}")
        spark.sql(f"DROP TABLE published_test.{name}_slots")
    published.attach()
    assert read() == states and len(states[0]) == 4


def test_no_task_gathers_a_bucket(spark):
    published = PublishedTables(spark, {"sales": ("id BIGINT, amount DOUBLE", "id"), "sums": ("id BIGINT, amount DOUBLE", None)}, "spread_test")
    plans = []

    def sums(new):
        rows = new("sales")
        plans.append(rows.groupBy("id").count()._jdf.queryExecution().executedPlan().toString())
        return rows

    one_key = spark.range(0, 4000, 1, 4).selectExpr("7L AS id", "double(id) AS amount")
    published.replace_all({"sales": lambda new: one_key, "sums": sums})
    files = spark.table("spread_test.sales").select(F.input_file_name()).distinct().count()
    assert files == 4 and "hashpartitioning(id" in plans[0] and spark.table("spread_test.sums").count() == 4000
