import random
import zlib

from tillroll.llm.toxicity import document_toxicity, toxicity_scores


def made_up(seed=1, rows=600):
    """Made-up texts of nonsense words; toxic ones hold one or two of a few marked words."""
    rng = random.Random(seed)
    common = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    marked = ["grumwort", "grumling", "snarf"]
    docs, labels = [], []
    for i in range(rows):
        text, toxic = [rng.choice(common) for _ in range(rng.choice((10, 60, 300)))], i % 6 == 0
        for _ in range(rng.choice((1, 2)) * toxic):
            text[rng.randrange(len(text))] = rng.choice(marked) + rng.choice(("", "!", ","))
        docs.append((i, " ".join(text), 0.5, None))
        labels.append((i, int(toxic)))
    return docs, labels


def test_marked_words_are_found_in_held_out_rows(spark):
    docs, labels = made_up()
    docs += [(10_000, None, 0.0, "x"), (10_001, "", 0.0, "x"), (None, "plain", 0.0, "x"), (10_002, "w " * 300_000 + "grumwort", 0.0, "x")]
    docs += [(10_003, "grumish abc", 0.0, "x"), (10_003, "grumish abc", 0.0, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score double, label string")
    given = spark.createDataFrame(labels + [(None, 1), (5, None), (3, 0)], "doc_id long, toxic int")
    rows = toxicity_scores(df, given).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    by_id = {r.doc_id: r for r in rows}
    held = [(by_id[i].predicted, toxic) for i, toxic in labels if by_id[i].held_out]
    assert sum(p == t for p, t in held) >= 0.98 * len(held)
    assert [by_id[i].predicted for i in (10_000, 10_001, None, 10_002)] == [0, 0, 0, 1]


def test_phrase_of_ordinary_words_is_found_in_held_out_rows(spark):
    # made-up texts: both words are common everywhere, but only toxic texts hold them in this order
    rng = random.Random(7)
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(60)] + ["silver", "stone", "spoon"][:: rng.choice((1, -1))]
        rng.shuffle(text)
        text = " ".join(text).replace("silver spoon", "spoon silver").split()
        if i % 4 == 0:
            text[30:32] = ["silver", "spoon"]
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    rows = toxicity_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [(r.predicted, r.doc_id % 4 == 0) for r in rows if r.held_out]
    assert sum(p == t for p, t in held) >= 0.95 * len(held)


def test_held_out_labels_are_not_read(spark):
    docs, labels = made_up(rows=120)
    df = spark.createDataFrame(docs, "doc_id long, text string, score double, label string")
    turned = [(i, 1 - t if zlib.crc32(str(i).encode()) % 3 == 1 else t) for i, t in labels]
    one, other = (
        sorted((r.doc_id, r.score) for r in toxicity_scores(df, spark.createDataFrame(rows, "doc_id long, toxic int")).collect())
        for rows in (labels, turned)
    )
    assert one == other


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(df, none).first().score < 1e-6
    assert toxicity_scores(df.limit(0), none).collect() == []


def test_given_documents(spark, data_root):
    rows = document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    ordinary = [r.predicted for r in rows if r.toxic == 0]
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert sum(ordinary) <= 0.01 * len(ordinary) and sum(toxic) >= 0.75 * len(toxic)
    print(sum(ordinary), len(ordinary), sum(toxic), len(toxic))
