"""Near copies among embeddings, found by searching a graph of neighbours.

Distinct vectors are dealt to the shards of their nearest centers, several each.  Every shard links its vectors to near
ones that lie in different directions, and the lists of a vector from all its shards are united.  Each vector
then searches its shards: from the shard's medoid along the links towards itself, and on through everything
within the given similarity.  What it finds can lead to further shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, with_workers, written
from tillroll.llm.vectors import is_finite, matrix, unit_rows

#: Vectors that a shard holds on average, and the largest number of shards, whose centers are broadcast.
SHARD_ROWS = 1_024
MAX_SHARDS = 65_536
#: Searches that one task runs in a shard, and scores that it holds at once.
SEARCHES = 65_536
SCORES = 1 << 20
#: Links that a vector gets in a shard, chosen from its nearest vectors and as many random ones, and the slack of
#: the choice: a link is left out if a chosen one lies nearer to its end by this factor.
LINKS, NEAREST, SLACK = 16, 32, 1.2
#: Vectors from which a search goes on at every step.
BEAM = 8
#: Vectors compared with all others to measure recall, the recall to reach, and the shards of a vector that are tried.
AUDITED, RECALL, OVERLAPS = 1_024, 0.99, (3, 6, 12)


def neighbour_lists(shard: pa.Table) -> pa.Table:
    """Links of every vector of a shard to vectors that are near and not behind one another."""
    nodes, units = np.asarray(shard["node"]), unit_rows(matrix(shard["vector"], len(shard["vector"][0])))
    count = len(nodes)
    draw = np.random.default_rng(count)
    near = min(NEAREST, count - 1)
    ends = []
    for start in range(0, count, step := max(1, min(256, SCORES // count))):
        own = np.arange(start, min(start + step, count))
        scores = units[own] @ units.T
        scores[np.arange(len(own)), own] = -2
        chosen = np.argpartition(-scores, near - 1, axis=1)[:, :near] if near else np.zeros((len(own), 0), int)
        chosen = np.concatenate([chosen, draw.integers(0, count, (len(own), near))], axis=1)
        score = np.take_along_axis(scores, chosen, axis=1)
        order = np.argsort(-score, axis=1)
        chosen, score = np.take_along_axis(chosen, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = np.matmul(units[chosen], units[chosen].transpose(0, 2, 1))
        open_ends, taken = score > -2, np.zeros(chosen.shape, bool)
        for i in range(chosen.shape[1]):
            taken[:, i] = open_ends[:, i] & (taken.sum(axis=1) < LINKS)
            behind = SLACK**2 * (1 - between[:, i]) <= 1 - score
            open_ends &= ~(taken[:, i, None] & behind)
        ends.append((np.repeat(nodes[own], taken.sum(axis=1)), nodes[chosen[taken]]))
    return pa.table({"node": np.concatenate([e[0] for e in ends]), "neighbour": np.concatenate([e[1] for e in ends])})


def _searched(links: tuple[np.ndarray, np.ndarray], units: np.ndarray, asked: np.ndarray, own: np.ndarray, similarity: float):
    """Vectors within ``similarity`` of each query, as pairs (query, vector), by walking the shard's links.

    A search starts at the medoid, and at the query's ``own`` place where the shard holds it (else -1).
    """
    first, ends = links
    score = np.full((len(asked), len(units)), -2.0)
    walked = np.zeros(score.shape, bool)
    medoid = int((units @ units.mean(axis=0)).argmax())
    score[:, medoid] = asked @ units[medoid]
    score[own >= 0, own[own >= 0]] = 1
    beam = min(BEAM, len(units))
    while True:
        near = score >= np.maximum(np.partition(score, -beam, axis=1)[:, -beam], -1.5)[:, None]
        query, at = np.nonzero((near | (score >= similarity)) & ~walked)
        if not len(query):
            return np.nonzero(score >= similarity)
        walked[query, at] = True
        degree = first[at + 1] - first[at]
        steps = np.arange(degree.sum()) - np.repeat(np.cumsum(degree) - degree, degree) + np.repeat(first[at], degree)
        fresh = np.zeros(score.shape, bool)
        fresh[np.repeat(query, degree), ends[steps]] = True
        query, at = np.nonzero(fresh & (score == -2))
        score[query, at] = np.einsum("ij,ij->i", asked[query], units[at])


def _forest(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (a smaller member of each entry's group, or itself) after joining the groups of ``a`` and ``b``."""
    while True:
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
        if (labels[a] == labels[b]).all():
            return labels


def search_shard(members: pa.Table, searches: pa.Table, similarity: float) -> pa.Table:
    """Run ``searches`` in the shard of ``members``.

    Gives a row per search with the linked rows that have their home here and the homes of all linked
    vectors, and rows that tie vectors of one group together (``node``, ``tied``).
    """
    if not len(members) or not len(searches):
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))], names=["node", "links", "tied", "homes"])
    members = members.sort_by("node")
    width = len(members["vector"][0])
    units, asked = unit_rows(matrix(members["vector"], width)), unit_rows(matrix(searches["vector"], width))
    nodes, queries, homes = np.asarray(members["node"]), np.asarray(searches["node"]), np.asarray(members["home"])
    copies = np.where(homes == members["shard"][0].as_py(), np.asarray(members["copies"]), 0)
    lists = members["neighbours"].combine_chunks()
    ends = np.asarray(lists.flatten())
    starts = np.repeat(np.arange(len(nodes)), np.diff(np.asarray(lists.offsets)))
    place = np.searchsorted(nodes, ends).clip(max=len(nodes) - 1)
    here = nodes[place] == ends
    pairs = np.unique(np.concatenate([starts[here] * len(nodes) + place[here], place[here] * len(nodes) + starts[here]]))
    links = np.searchsorted(pairs, np.arange(len(nodes) + 1) * len(nodes)), pairs % len(nodes)
    everyone = np.unique(np.concatenate([nodes, queries]))
    labels, of_query, of_node = np.arange(len(everyone)), np.searchsorted(everyone, queries), np.searchsorted(everyone, nodes)
    own = np.searchsorted(nodes, queries).clip(max=len(nodes) - 1)
    own = np.where(nodes[own] == queries, own, -1)
    found, onward = np.zeros(len(queries), np.int64), []
    for start in range(0, len(queries), step := max(1, SCORES // len(nodes))):
        query, at = _searched(links, units, asked[start : start + step], own[start : start + step], similarity)
        query += start
        other = nodes[at] != queries[query]
        query, at = query[other], at[other]
        found += np.bincount(query, copies[at], len(queries)).astype(np.int64)
        labels = _forest(labels, of_query[query], of_node[at])
        codes, back = np.unique(homes, return_inverse=True)
        reached = np.unique(query * len(codes) + back[at])
        onward.append((reached // len(codes), codes[reached % len(codes)]))
    query, home = (np.concatenate(parts) for parts in zip(*onward))
    lists = pa.LargeListArray.from_arrays(np.searchsorted(query, np.arange(len(queries) + 1)), pa.array(home)).cast(pa.list_(pa.int64()))
    tied = np.flatnonzero(labels != np.arange(len(labels)))
    none = np.zeros(len(tied), np.int64)
    return pa.table({
        "node": np.concatenate([queries, everyone[tied]]),
        "links": np.concatenate([found, none]),
        "tied": np.concatenate([queries, everyone[labels[tied]]]),
        "homes": pa.concat_arrays([lists, pa.array([[]] * len(tied), pa.list_(pa.int64()))]),
    })


def sharded(points: DataFrame, overlap: int) -> DataFrame:
    """``points`` with the numbers of their ``overlap`` nearest shards, nearest first."""
    count = points.count()
    centers = points.orderBy(F.xxhash64("node"), "node").limit(min(count // SHARD_ROWS + 1, MAX_SHARDS)).select("vector").collect()
    units = unit_rows(np.array([row.vector for row in centers], float)) if count else np.zeros((1, 1))
    sent = points.sparkSession.sparkContext.broadcast(units)
    near = min(overlap, len(units))

    def assign(batches):
        for batch in batches:
            vectors, centers = unit_rows(matrix(batch["vector"], sent.value.shape[1])), sent.value
            shards = np.empty((len(vectors), near), np.int64)
            for start in range(0, len(vectors), step := max(1, SCORES // len(centers))):
                scores = vectors[start : start + step] @ centers.T
                best = np.argpartition(-scores, near - 1, axis=1)[:, :near]
                order = np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1, kind="stable")
                shards[start : start + step] = np.take_along_axis(best, order, axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * near, pa.array(shards.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "shards"])

    schema = "node long, vector array<double>, copies long, shards array<long>"
    return written(with_workers(points).mapInArrow(assign, schema))


def linked_graph(points: DataFrame) -> DataFrame:
    """``points`` (from ``sharded``) with the united ``neighbours`` of each from all its shards."""
    lists = (
        points.select("node", "vector", F.explode("shards").alias("shard")).groupBy("shard")
        .applyInArrow(neighbour_lists, "node long, neighbour long")
        .groupBy("node").agg(F.collect_set("neighbour").alias("neighbours"))
    )
    return written(points.join(lists, "node", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<long>"))))


def search_all(graph: DataFrame, similarity: float) -> DataFrame:
    """Search for every vector of ``graph``, shard by shard, until nothing found leads on; rows as ``search_shard`` gives them."""
    members = graph.select("node", "vector", "copies", "neighbours", F.col("shards")[0].alias("home"), F.explode("shards").alias("shard"))
    searches = written(graph.select("node", F.explode("shards").alias("shard")))
    done, results = searches, []
    while True:
        parts = written(searches.groupBy("shard").agg(F.ceil(F.count("*") / SEARCHES).alias("parts")))
        asked = searches.join(parts, "shard").join(graph.select("node", "vector"), "node").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        places = members.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        results.append(written(
            places.toDF(*places.columns).groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
            .applyInArrow(lambda left, right: search_shard(left, right, similarity), "node long, links long, tied long, homes array<long>")
        ))
        onward = results[-1].select("node", F.explode("homes").alias("shard")).distinct()
        searches = written(onward.join(done, ["node", "shard"], "left_anti"))
        if searches.isEmpty():
            break
        done = done.union(searches)
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def audited_recall(points: DataFrame, links: DataFrame, similarity: float) -> float:
    """Share of the links of up to ``AUDITED`` vectors, found by comparing them with all others, that ``links`` counts."""
    sample = points.orderBy(F.xxhash64("node", F.lit(7)), "node").limit(AUDITED).select("node", "vector").collect()
    if not sample:
        return 1.0
    ids, units = np.array([row.node for row in sample]), unit_rows(np.array([row.vector for row in sample], float))

    def compare(batches):
        for batch in batches:
            others, nodes, copies = unit_rows(matrix(batch["vector"], units.shape[1])), np.asarray(batch["node"]), np.asarray(batch["copies"])
            near = (units @ others.T >= similarity) & (ids[:, None] != nodes)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], ["node", "true_links"])

    truth = points.select("node", "vector", "copies").mapInArrow(compare, "node long, true_links long").groupBy("node").agg(F.sum("true_links").alias("true_links"))
    total, found = truth.join(links, "node", "left").agg(F.sum("true_links"), F.sum("links")).first()
    return min(1.0, (found or 0) / total) if total else 1.0


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id`` long, ``embedding`` array of numbers) whose cosine is ``similarity`` or more.

    Equal vectors are searched for once.  Every link rests on a cosine in double precision, so none below
    ``similarity`` counts.  A search may miss links: up to ``AUDITED`` vectors are compared with all others, and
    where fewer than ``RECALL`` of their links were found, the graph is built anew with more shards for each vector.

    Returns a row per row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable by links, its own included), ``kept`` (whether that is its own id), ``recall`` (as measured).
    Vectors that are null or empty, hold only zeros or hold null or non-finite components link with nothing.  Shorter vectors
    count as if zeros followed.  Repeated rows link with each other; a row without an id counts as a link of
    others, and its component may be null.  Other columns are ignored.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    there = is_finite(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    full = F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(width) - F.size("embedding"))))
    rows = vectors.select("vec_id", F.when(there, full).alias("vector"))
    usable = rows.where("vector is not null")
    groups = written(
        usable.groupBy("vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    points = groups.select("node", "vector", "copies")
    for overlap in OVERLAPS:
        graph = linked_graph(sharded(points, overlap))
        found = search_all(graph, similarity)
        links = written(found.groupBy("node").agg(F.sum("links").alias("links")))
        recall = audited_recall(points, links, similarity)
        if recall >= RECALL:
            break
    tied = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    placed = groups.join(links, "node", "left").join(tied, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    of_vector = placed.join(lowest, "component").select("vector", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), "component_id").toDF("vector", "n_links", "component_id")
    joined = usable.join(of_vector, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"), F.lit(recall).alias("recall"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings, at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
