import random

import corpus_pipeline
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.tables import read_table


def test_stages_act_on_given_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() < rows, name
        rows = docs.count()
    assert docs.select("doc_id").distinct().count() == rows
    result = corpus_pipeline.run(spark, folder)
    assert set(columns) < set(result.columns) and result.count() > 0
    toxic = labels.where("toxic = 1").count()
    assert result.join(labels.where("toxic = 1"), "doc_id").select("doc_id").distinct().count() < 0.4 * toxic


def test_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(4)
    # made-up texts
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(50))
    one, two, three = text(), text(), text()
    rows = [(1, one), (1, one), (2, one + " "), (3, two), (3, three), (None, text()), (None, text()), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 3, 3, 4]
    assert corpus_pipeline.without_near_copies(spark, kept, "").count() == 6
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_columns_with_clashing_names_and_other_texts_of_an_id_stay(spark):
    extra = ["content", "row", "copy", "copies", "text_sha256", "place"]
    rows = [(i, t, "s", *extra) for i, t in [(1, "a b c"), (2, "a b c"), (2, "other"), (None, "a b c"), (3, "third text")]]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *extra])
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c"), (1, "a b c"), (2, "other"), (3, "third text")]
    for _, stage in corpus_pipeline.STAGES[1:4]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns and {tuple(r)[3:] for r in result.collect()} == {tuple(extra)}


def test_near_copies_share_runs_of_five_words(spark):
    # made-up texts: 69 of 85 runs of four words in common, but only 66 of 86 runs of five
    words = [f"word{i}" for i in range(80)]
    edited = [f"other{i}" if i in (25, 50) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_duplicates(docs).where("kept").count() == 1
    assert corpus_pipeline.without_near_copies(spark, docs, "").count() == 2
