from pyspark.sql import functions as F

from tillroll.llm.fingerprints import deleted, fingerprint, fingerprint_text, inserted, likeness, part_hashes, text_parts


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return df.withColumn("hashes", part_hashes(text_parts(F.col("text")))).select("id", fingerprint(F.col("hashes")).alias("fp"))


def test_order_is_free_and_parts_come_and_go(spark):
    first, second = "one line\nanother. And more", "a third\na fourth"
    fp = prints(spark, [f"{first}\n{second}", f"{second}\n{first}", first, second, None, "", "other"]).cache()
    text = {r["id"]: r["t"] for r in fp.select("id", fingerprint_text(F.col("fp")).alias("t")).collect()}
    assert text[0] == text[1] and text[4] == text[5] and len({*text.values()}) == 5
    one = lambda i: fp.where(f"id = {i}").select(F.col("fp").alias(f"f{i}"))
    row = one(0).crossJoin(one(2)).crossJoin(one(3)).select(
        (inserted(F.col("f2"), F.col("f3")) == F.col("f0")).alias("added"), (deleted(F.col("f0"), F.col("f3")) == F.col("f2")).alias("removed")
    ).first()
    assert row.added and row.removed


def test_likeness_follows_shared_parts(spark):
    lines = [f"line number {i} of this text" for i in range(40)]
    texts = ["\n".join(lines), "\n".join(lines[:30] + [f"changed {i}" for i in range(10)]), "\n".join(f"new {i}" for i in range(40)), "\n" * 70_000]
    fp = prints(spark, texts).cache()
    base = fp.where("id = 0").select(F.col("fp").alias("base"))
    near = {r["id"]: r["l"] for r in fp.crossJoin(base).select("id", likeness(F.col("fp"), F.col("base")).alias("l")).collect()}
    assert near[0] == 1 and 0.55 < near[1] < 0.95 and near[2] < 0.3 and 0 <= near[3] <= 1
