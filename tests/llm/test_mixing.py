import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mixed_documents, mixture_slots, permuted, source_targets


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Targets by handing out the excess until no target is above its most."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        over = {s for s in order if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, "d": 300, None: 70, "": 1}, {"a": 7}, {"x": 0, "y": 9}, {"é": 50, "z": 50, "Z": 50},
])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    assert {r.source: r.target for r in source_targets(rows).collect()} == pytest.approx(shared_out(sizes))


def test_permutation_hits_every_index_once(spark):
    for count in (1, 2, 7, 1000):
        rows = spark.range(count).select(permuted(F.col("id"), F.lit(count), F.lit(5)).alias("at")).collect()
        assert sorted(r["at"] for r in rows) == list(range(count))


def test_slots_take_every_block_before_repeating(spark):
    targets = spark.createDataFrame([(0, 2560, 6400.0), (1, 100, 0.0)], "place int, source_size long, target double")
    slots = mixture_slots(targets, 256).groupBy("place", "block").count().collect()
    assert sorted((s["place"], s["count"]) for s in slots) == [(0, 2)] * 5 + [(0, 3)] * 5


def test_taken_words(spark):
    sources = ["a", "b", None]
    rows = [(i, "word " * (i % 90), sources[min(2, i % 7)], 1) for i in range(1500)]
    rows += [(3000, "w " * 40_000, "a", 1), (3001, None, "a", 1), (3001, None, "a", 1), (None, " x\n", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    result = mixed_documents(docs).collect()
    assert sorted((r.doc_id or -1, r["size"]) for r in result) == sorted((i or -1, len((t or "").split())) for i, t, *_ in rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in result)
    for target in {r.target for r in result}:
        assert sum(r.taken for r in result if r.target == target) == pytest.approx(target, abs=1)
    again = mixed_documents(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))
    assert mixed_documents(docs.limit(0)).collect() == []


def test_shards_hold_each_source_by_its_share(spark):
    targets = spark.createDataFrame([(0, 256 * 9000, 256.0 * 9000), (1, 256 * 9000, 256.0 * 27_000)], "place int, source_size long, target double")
    counts = {(r.shard, r.place): r["count"] for r in mixture_slots(targets).groupBy("shard", "place").count().collect()}
    shards = {shard for shard, _ in counts}
    assert shards == set(range(9))
    for shard in shards:
        # 1,000 and 3,000 slots a shard on average; the bounds are five standard deviations
        assert abs(counts[shard, 0] - 1000) < 150 and abs(counts[shard, 1] - 3000) < 260
    assert len({counts[shard, 0] for shard in shards}) > 1


def test_whole_documents_go_to_the_shards_that_take_their_first_word(spark):
    docs = spark.createDataFrame([(i, "word " * 600, "ab"[i % 2]) for i in range(6000)], "doc_id long, text string, source string")
    result = mixed_documents(docs).collect()
    shards = {}
    for r in result:
        assert len(r.shards) <= 3 and r.shards == sorted(r.shards)
        for shard in r.shards:
            shards.setdefault(shard, [0, 0])[r.doc_id % 2] += 1
    assert set(shards) == set(range(4))
    assert all(1.5 < b / a < 2.7 for a, b in shards.values())
    for odd in (0, 1):
        own = [r for r in result if r.doc_id % 2 == odd]
        assert sum(600 * len(r.shards) for r in own) == pytest.approx(own[0].target, rel=0.05)
