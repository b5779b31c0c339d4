"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach over ``edges`` (``a``, ``b``), as (``node``, ``component``).

    Alternates two steps until nothing changes: every node first ties its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows.  Each ends with one row per node that points at the
    smallest node of its component.  Steps are joins and minima, so a node with very many edges is
    pre-aggregated before a shuffle and split in the joins.  Nodes without an edge to another node, and
    edges with a null end, give no row.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("node") != F.col("root")))
        .distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("root").alias("component")).union(
                links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            )
        seen = state
        both = links.union(links.select("root", "node")).toDF("at", "other")
        lowest = both.groupBy("at").agg(F.least("at", F.min("other")).alias("low"))
        large = (
            both.where(F.col("other") > F.col("at")).join(lowest, "at")
            .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node").where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        links = stored(small.union(lowest).distinct())
