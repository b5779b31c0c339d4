"""Mixing sources to target weights: fixed-length blocks of words, drawn per source into output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored, word_count

#: Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (1, 2, 3)
#: A source is taken at most so many times.
MOST_PASSES = 3
BLOCK_WORDS = 256
#: Blocks in an output shard, on average.
SHARD_BLOCKS = 4096
#: Documents of a source that one running sum covers.
BUCKET_ROWS = 5000
#: Slots made from one row at a time.
SLOT_CHUNK = 10_000
PERMUTATION_ROUNDS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take of each source: (``source``, ``place``, ``source_size``, ``target``).

    The words of all sources (``sizes``: ``source``, ``size``) are shared out by weight.  A target stops at
    ``most_passes`` times its source's size and the excess is shared again by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = sources.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", weight).withColumn("most", most_passes * F.col("source_size"))
    # in order of most / weight, the first sources reach their most; the level is what a unit of weight gets after them
    filled = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = sources.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.min(F.when(F.col("most") > F.col("weight") * F.col("level"), F.struct(F.col("most") / F.col("weight"), "place", "level")))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce(level.over(everything)["level"], F.lit(0.0)))
    return sources.select("source", "place", "source_size", target.alias("target"))


def permuted(index: Column, count: Column, seed: Column) -> Column:
    """Image of ``index`` under a pseudorandom permutation of 0 .. ``count`` - 1.

    In each round an index and its mirror image around a random point either swap or stay, by a hash that
    both share, so every round is a permutation for any ``count``.
    """
    def swapped(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, turn), count) - at, count)
        return F.when(F.xxhash64(seed, turn, F.greatest(at, mirror)) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swapped)


def laid_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``start`` of each document in the stream of its source's words; ``sizes`` has ``doc_id``, ``source``, ``size``.

    Documents are spread over buckets by a hash of their id, as many as the rows need, so that the running
    sum of a large source is made in many tasks.
    """
    buckets = max(1, -(-sizes.count() // BUCKET_ROWS))
    spread = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    starts = spread.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket")
    starts = starts.select("source", "bucket", (F.sum("words").over(running) - F.col("words")).alias("bucket_start"))
    within = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    spread = spread.withColumn("before", F.sum("size").over(within) - F.col("size")).alias("d")
    named = targets.withColumnRenamed("source", "name")
    starts = starts.join(named, F.col("source").eqNullSafe(F.col("name"))).alias("s")
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.bucket") == F.col("s.bucket"))
    return spread.join(starts, same).select(
        "doc_id", "size", "place", "source_size", "target", (F.col("bucket_start") + F.col("before")).alias("start")
    )


def mixture_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Slots of the mix: (``shard``, ``place``, ``slot``, ``block``, ``words``), one for each block taken from a source.

    A source gets as many slots as its target fills; the last one takes only the first ``words`` words of its
    block, so that the target is met to the word.  Each slot falls on a random shard: the sources' counts in a
    shard are a multinomial draw while every source's total stays exact.  Slots map to the source's blocks
    through one permutation after another, so no block is taken again before all are.  A last block that isn't
    full comes last in each turn.
    """
    size = F.col("source_size")
    wanted = targets.where("source_size > 0").select(
        "place", F.ceil(size / block_words).alias("blocks"), F.floor(size / block_words).alias("full_blocks"),
        F.floor(F.round("target") / size).alias("turns"), F.pmod(F.round("target").cast("long"), size).alias("rest"),
    ).withColumn("slots", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words)).withColumn(
        "shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS))
    )
    chunks = wanted.where("slots > 0").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOT_CHUNK)))
    ).repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "place", "chunk")
    first = F.col("chunk") * SLOT_CHUNK
    slots = chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOT_CHUNK, F.col("slots")) - 1)))
    turn, at, full = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks"), F.col("full_blocks")
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "place", "slot"), "shards").alias("shard"), "place", "slot",
        F.when(at < full, permuted(at, F.greatest(full, F.lit(1)), F.xxhash64(F.lit(seed), "place", turn))).otherwise(at).alias("block"),
        F.when(turn < F.col("turns"), block_words).otherwise(F.least(F.lit(block_words), F.col("rest") - at * block_words)).alias("words"),
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """What a mix of all sources takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A document's size is its number of words, runs of characters other than ASCII white space.  Each source's
    documents are packed into blocks of ``block_words`` words, which the slots of the mix name by index.
    Returns, a row per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted of its
    source), ``taken`` (words taken, repeats counted; at most three times ``size``) and ``shards``, the output
    shards that get the whole document where a mix isn't to cut texts: those that take its first word.

    The result depends on the rows and ``seed`` alone.  Null and blank texts have size 0 and give nothing.  A
    null source is a source.  Repeated rows count each.  Other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sizes, weights))
    placed = laid_out(sizes, targets)
    # few rows become many slots, so their estimated size is far too small to decide on a broadcast
    draws = mixture_slots(targets, block_words, seed).groupBy("place", "block").agg(
        F.collect_list(F.struct("shard", "words")).alias("draws")
    ).hint("merge")
    start, end, block_start = F.col("start"), F.col("start") + F.col("size"), F.col("block") * block_words
    first, last = F.floor(start / block_words), F.floor((end - 1) / block_words)
    words = F.aggregate("draws", F.lit(0).cast("long"), lambda so_far, draw: so_far + F.greatest(
        F.lit(0), F.least(end, block_start + draw["words"]) - F.greatest(start, block_start)
    ))
    begun = F.filter("draws", lambda draw: (start >= block_start) & (start < block_start + draw["words"]))
    own = ["doc_id", "size", "source_size", "target"]
    nowhere = F.array().cast("array<bigint>")
    taken = (
        placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
        .join(draws, ["place", "block"], "left")
        .groupBy(*own, "place", "start").agg(
            F.coalesce(F.sum(words), F.lit(0)).alias("taken"),
            F.coalesce(F.max(F.array_sort(F.transform(begun, lambda draw: draw["shard"]))), nowhere).alias("shards"),
        )
    )
    return taken.select(*own, "taken", "shards").unionByName(
        placed.where("size = 0").select(*own, F.lit(0).cast("long").alias("taken"), nowhere.alias("shards"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixed_documents(read_table(spark, data_dir, "documents"))
