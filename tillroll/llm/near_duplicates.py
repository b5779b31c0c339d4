"""Near-duplicate documents: an LSH forest finds candidates, full shingle sets confirm them.

1. Every document gets the set of its distinct shingles (runs of four words, unless told otherwise) and a MinHash signature of 64 values.
   Documents with equal sets collapse into one.
2. The signatures are sorted in several orders, each starting at another value.  Documents next to each
   other that share a prefix form a region.  The prefix starts at two values and grows, region by region,
   only where more documents share it than one task compares at once.
3. Inside a region, documents whose signatures agree enough are tied to one of them; the ties of all
   orders give families.  A family is a superset of linked documents.
4. Each family's whole texts meet once, and their full sets decide which documents are linked.  Only
   ties to a component's first document leave a task, never all pairs.
5. A family too large for one task is first compared in parts.  Documents that these leave in different
   components then meet in pairs of blocks, so that every two of them are compared or already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hashing import mix, text_blocks, word_hashes
from tillroll.llm.tables import read_table, stored, with_workers

SHINGLE_WORDS = 4
#: Documents are linked from this Jaccard similarity, in per cent.
LINK_PERCENT = 80

VALUES = 64
#: Sorted orders of the signature; a pair at similarity 0.8 shares a region in one of them but for 4 in 100,000.
ORDERS = 10
FIRST_DEPTH = 2
#: Equal values of 64 from which documents are candidates: four standard deviations below the mean at 0.8.
CANDIDATE_VALUES = 38
#: Documents compared at once in a region; where more share a prefix, a longer one is used.
REGION_ROWS = 2000
#: Shingles compared at once in a family: bounds a task's memory; larger families are compared in blocks.
FAMILY_SHINGLES = 2_000_000

#: Odd factors: the first ones for the places in a shingle, the last 64 for the MinHash functions.
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SHINGLE_WORDS + VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FUNCTION = _FACTORS[-VALUES:]


def shingle_sets(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than ``shingle_words`` words has one shingle, all its words; one without words has none.
    """
    position = _FACTORS[:shingle_words]
    for _, data, offsets in text_blocks(column):
        words, at = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - shingle_words + 1), np.uint64)
        for place, factor in enumerate(position):
            runs += words[place : place + len(runs)] * factor
        runs = mix(runs)
        for first, last in zip(at[:-1], at[1:]):
            if last - first >= shingle_words:
                yield np.unique(runs[first : last - shingle_words + 1])
            elif last > first:
                short = (words[first:last] * position[: last - first]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(last - first)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """64 MinHash values of 16 bits for each set that isn't empty, as big-endian bytes, which sort like the values.

    Minima of large sets are all near 0, so each is mixed before its top bits are taken.
    """
    full = [s for s in sets if len(s)]
    out = np.zeros((len(full), VALUES), ">u2")
    # a few thousand shingles at a time stay in the processor's cache over all functions
    first = 0
    sizes = np.cumsum([0, *map(len, full)])
    while first < len(full):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + 16384, "right")) - 1)
        hashes, starts = np.concatenate(full[first:last]), sizes[first:last] - sizes[first]
        for k, factor in enumerate(_FUNCTION):
            out[first:last, k] = mix(np.minimum.reduceat(hashes * factor, starts)) >> np.uint64(48)
        first = last
    return out.view(np.uint8)


def _sketch_batches(batches: Iterator[pa.RecordBatch], shingle_words: int = SHINGLE_WORDS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            sets = list(shingle_sets(part.column("text"), shingle_words))
            rows = iter(_signatures(sets))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )


def sketch(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, a hash of the whole set and the MinHash signature of each row (``doc_id``, ``text``)."""
    return with_workers(docs).select("doc_id", "text").mapInArrow(
        partial(_sketch_batches, shingle_words=shingle_words), "doc_id long, n_shingles long, set_hash binary, signature binary"
    )


def tie_components(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Ties (row, first row of its component) of the graph in which ``similar(row, rows)`` marks neighbours.

    Only rows without a component yet are compared, so a dense group takes about one comparison per row.
    """
    rest = np.arange(count)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            found = similar(todo.pop(), rest)
            reached, rest = rest[found], rest[~found]
            todo.extend(reached)
            for row in reached:
                yield int(row), int(root)


def _regions(signatures: np.ndarray, rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Cut sorted ``rows`` into runs that share their first ``depth`` values, deeper where a run is large."""
    if depth > VALUES:
        # more documents than a region holds have one signature: overlapping parts keep them connected
        for start in range(0, len(rows) - 1, REGION_ROWS - 1):
            yield rows[start : start + REGION_ROWS]
        return
    prefix = signatures[rows, : 2 * depth]
    cuts = [0, *(np.flatnonzero((prefix[1:] != prefix[:-1]).any(1)) + 1), len(rows)]
    for first, last in zip(cuts, cuts[1:]):
        if last - first > REGION_ROWS:
            yield from _regions(signatures, rows[first:last], depth + 1)
        elif last - first > 1:
            yield rows[first:last]
    if depth > FIRST_DEPTH and len(cuts) > 2:
        # the parts of a region that was cut stay comparable through the first row of each
        heads = rows[cuts[:-1]]
        for start in range(0, len(heads) - 1, REGION_ROWS - 1):
            yield heads[start : start + REGION_ROWS]


def _candidate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between candidates in a partition sorted by order and rotated signature."""

    def ties(ids: np.ndarray, signatures: np.ndarray) -> pa.RecordBatch:
        found = []
        values = signatures.view(np.uint16)
        for rows in _regions(signatures, np.arange(len(ids)), FIRST_DEPTH):
            own = values[rows]
            found += [
                (ids[rows[row]], ids[rows[root]])
                for row, root in tie_components(
                    len(rows), lambda at, rest: (own[rest] == own[at]).sum(1) >= CANDIDATE_VALUES
                )
            ]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    held_ids, held = np.zeros(0, np.int64), np.zeros((0, 2 * VALUES), np.uint8)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(len(ids), -1)
        held_ids, held = np.concatenate([held_ids, ids]), np.concatenate([held, keys])
        # the last region may go on in the next batch, unless it is so large that it is cut anyway
        last = np.flatnonzero((held[:, : 2 * FIRST_DEPTH] != held[-1, : 2 * FIRST_DEPTH]).any(1))
        done = last[-1] + 1 if len(last) else 0
        if len(held) - done > 20 * REGION_ROWS:
            done = len(held) - 1
        if done:
            yield ties(held_ids[:done], held[:done])
            held_ids, held = held_ids[done:], held[done:]
    if len(held):
        yield ties(held_ids, held)


def candidate_ties(sketches: DataFrame, parts: int) -> DataFrame:
    """Candidate ties (``a``, ``b``) from every sorted order of the signatures of ``sketches``."""
    rotated = F.array(*(
        F.struct(
            F.lit(order).cast("byte").alias("order"),
            F.concat(
                F.substring("signature", 2 * start + 1, 2 * VALUES), F.substring("signature", 1, 2 * start)
            ).alias("key"),
        )
        for order, start in enumerate(range(0, ORDERS * (VALUES // ORDERS), VALUES // ORDERS))
    ))
    entries = sketches.select("doc_id", F.inline(rotated))
    return (
        entries.repartitionByRange(parts, "order", "key")
        .sortWithinPartitions("order", "key", "doc_id")
        .mapInArrow(_candidate_batches, "a long, b long")
        .distinct()
    )


def _links(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that marks which of ``rest`` are linked with row ``at``; each ``rest`` must lie within the one before."""
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(len(shingles) and shingles.max() + 1, bool)
    kept = {"rest": np.arange(len(sets)), "shingles": shingles, "starts": starts}

    def linked(at: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(kept["rest"]):
            kept["rest"] = rest
            kept["shingles"] = np.concatenate([shingles[starts[r] : starts[r] + sizes[r]] for r in rest])
            kept["starts"] = np.cumsum(sizes[rest]) - sizes[rest]
        mine = shingles[starts[at] : starts[at] + sizes[at]]
        own[mine] = True
        shared = np.add.reduceat(own[kept["shingles"]], kept["starts"], dtype=np.int64)
        own[mine] = False
        shared = shared[np.searchsorted(kept["rest"], rest)]
        return 100 * shared >= LINK_PERCENT * (sizes[at] + sizes[rest] - shared)

    return linked


def _tie_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirmed_batches(
    batches: Iterator[pa.RecordBatch], family_shingles: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Ties between documents linked on their full sets, in a partition sorted by order and family."""

    def ties(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = tie_components(len(ids), _links(sets)) if len(ids) > 1 else ()
        return _tie_batch([(ids[row], ids[root]) for row, root in pairs])

    family, ids, sets, held = None, [], [], 0
    for batch in batches:
        keys = zip(batch.column("order").to_pylist(), batch.column("family").to_pylist())
        rows = zip(keys, batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), shingle_words))
        for key, doc_id, shingles in rows:
            if not len(shingles):
                continue
            if key != family or held + len(shingles) > family_shingles:
                yield ties(ids, sets)
                # a family cut for its size goes on from its last document
                keep = -1 if key == family else len(ids)
                family, ids, sets = key, ids[keep:], sets[keep:]
                held = sum(map(len, sets))
            ids.append(doc_id)
            sets.append(shingles)
            held += len(shingles)
    yield ties(ids, sets)


def confirmed_ties(
    docs: DataFrame, members: DataFrame, large: DataFrame, parts: int, family_shingles: int, shingle_words: int
) -> DataFrame:
    """Ties (``a``, ``b``) between linked documents; ``members`` has (``doc_id``, ``family``, ``n_shingles``, ``signature``).

    A family that fits one task is compared as a whole.  One of ``large`` (``family``) is cut into overlapping
    parts along several orders of its signatures, which connects most of it; ``crossing_ties`` finds the rest.
    """
    orders = F.when(F.col("large"), F.sequence(F.lit(0), F.lit(ORDERS - 1))).otherwise(F.array(F.lit(0)))
    step = 2 * (VALUES // ORDERS)
    place = F.when(F.col("large"), F.expr(f"substring(signature, `order` * {step} + 1, 16)"))
    placed = (
        members.join(large.withColumn("large", F.lit(True)), "family", "left")
        .select("doc_id", "family", "large", "signature", F.explode(orders).alias("order"))
        .select("doc_id", "family", "order", place.alias("place"))
    )
    return (
        docs.select("doc_id", "text").join(placed, "doc_id")
        .repartitionByRange(parts, "order", "family", "place")
        .sortWithinPartitions("order", "family", "place", "doc_id")
        .mapInArrow(
            partial(_confirmed_batches, family_shingles=family_shingles, shingle_words=shingle_words), "a long, b long"
        )
    )


def _crossing_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Ties between components with linked documents, in a partition sorted by pair of blocks."""

    def ties(components: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        if len(set(components)) < 2:
            return _tie_batch([])
        known, linked = np.array(components), _links(sets)

        def connected(at: int, rest: np.ndarray) -> np.ndarray:
            found = known[rest] == known[at]
            if not found.all():
                found[~found] = linked(at, rest[~found])
            return found

        pairs = {(components[row], components[root]) for row, root in tie_components(len(known), connected)}
        return _tie_batch([(a, b) for a, b in pairs if a != b])

    pair, components, sets = None, [], []
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in ("family", "low", "high")))
        rows = zip(keys, batch.column("component").to_pylist(), shingle_sets(batch.column("text"), shingle_words))
        for key, component, shingles in rows:
            if key != pair:
                yield ties(components, sets)
                pair, components, sets = key, [], []
            if len(shingles):
                components.append(component)
                sets.append(shingles)
    yield ties(components, sets)


def crossing_ties(
    docs: DataFrame, members: DataFrame, components: DataFrame, parts: int, family_shingles: int, shingle_words: int
) -> DataFrame:
    """Ties (``a``, ``b``) between those ``components`` (``node``, ``component``) of a family that have linked documents.

    The documents of a family are dealt to blocks, two of which fit one task.  A component that fills blocks has
    its own, which needn't meet each other; smaller ones share blocks.  All other pairs of blocks are compared.
    """
    block = max(1, family_shingles * 2 // 5)
    rows = (
        members.groupBy("doc_id", "family").agg(F.sum("n_shingles").alias("size"))
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    sizes = rows.groupBy("family", "component").agg(F.sum("size").alias("size"))
    owners = sizes.select("family", "component", "size", F.when(F.col("size") > block, F.col("component")).alias("own"))
    family = Window.partitionBy("family")
    groups = (
        owners.groupBy("family", "own").agg(F.ceil(F.sum("size") / block).alias("blocks"))
        .withColumn("all_blocks", F.sum("blocks").over(family))
        .withColumn("first", F.sum("blocks").over(family.orderBy("own")) - F.col("blocks"))
        .withColumnRenamed("own", "owner").withColumnRenamed("family", "of")
    )
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("all_blocks") - 1),
        lambda other: F.when(F.col("own").isNull(), other != F.col("block"))
        .otherwise((other < F.col("first")) | (other >= F.col("first") + F.col("blocks"))),
    )
    placed = (
        rows.join(owners.drop("size"), ["family", "component"])
        .join(groups, (F.col("family") == F.col("of")) & F.col("own").eqNullSafe(F.col("owner")))
        .withColumn("block", F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .select("doc_id", "family", "component", "block", F.explode(others).alias("other"))
        .select("doc_id", "family", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    return (
        docs.select("doc_id", "text").join(placed, "doc_id")
        .repartition(parts, "family", "low", "high")
        .sortWithinPartitions("family", "low", "high", "component", "doc_id")
        .mapInArrow(partial(_crossing_batches, shingle_words=shingle_words), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, family_shingles: int = FAMILY_SHINGLES
) -> DataFrame:
    """Component of near-duplicate documents for each row of ``docs`` (``doc_id`` long, ``text`` string).

    Words are runs of characters other than ASCII white space, ``A-Z`` lower-cased.  Documents are linked
    when 100 * |intersection| >= 80 * |union| of their sets of distinct runs of ``shingle_words`` words.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (whether the
    document is that one), a row per row of ``docs``.

    Null or blank texts have an empty set and are linked with nothing.  Rows that share an id count as one
    document with several texts.  A row without an id is linked with nothing and kept.  Other columns are
    ignored.  ``family_shingles`` bounds what one task compares at once, not the result.
    """
    with_workers(docs)
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sketches = stored(sketch(docs, shingle_words))
    named = sketches.where("doc_id is not null and set_hash is not null")
    firsts = named.groupBy("set_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    copies = (
        named.select("doc_id", "set_hash").join(firsts.where("rows > 1"), "set_hash")
        .where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )
    distinct = stored(
        named.join(firsts.select(F.col("first").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"])
        .dropDuplicates(["doc_id", "set_hash"]).drop("set_hash")
    )
    families = connected_components(candidate_ties(distinct, parts)).toDF("doc_id", "family")
    members = distinct.join(families, "doc_id")
    large = stored(members.groupBy("family").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > family_shingles).select("family"))
    confirmed = confirmed_ties(docs, members, large, parts, family_shingles, shingle_words)
    components = connected_components(copies.union(confirmed))
    if not large.isEmpty():
        crossing = crossing_ties(docs, members.join(large, "family"), components, parts, family_shingles, shingle_words)
        components = connected_components(crossing.union(components))
    components = components.toDF("doc_id", "component")
    return (
        sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
