import random

import numpy as np

from tillroll.llm.quality import document_quality, quality_grades


def made_up(rows=900, seed=2):
    """Made-up texts of three grades: the better, the fewer words are shouted."""
    rng = random.Random(seed)
    docs, grades = [], []
    for i in range(rows):
        grade = i % 3
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.choice((20, 80)))]
        words = [w.upper() + "!!" if rng.random() < (0.8, 0.3, 0.0)[grade] else w for w in words]
        docs.append((i, " ".join(words), None))
        grades.append((i, grade))
    return docs, grades


def test_unseen_texts_are_ordered_by_grade(spark):
    docs, grades = made_up()
    odd = [(5000, None, None), (5001, "", None), (5002, "ab", None), (None, "abcd " * 100_000, None), (5003, "a b", None), (5003, "a b", None)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, kept string")
    given = spark.createDataFrame(grades[:600] + [(None, 1), (7, None)], "doc_id long, grade int")
    rows = quality_grades(df, given, top=2).collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 and r.kept == (r.tail_probability >= 0.5) for r in rows)
    by_id = {r.doc_id: r for r in rows}
    means = [np.mean([by_id[i].expected_grade for i, g in grades[600:] if g == grade]) for grade in range(3)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert by_id[5000][3:] == by_id[5001][3:]


def test_without_grades_or_rows(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert quality_grades(df, none, top=2).first().tail_probability == 0.5
    assert quality_grades(df.limit(0), none, top=2).collect() == []


def test_given_documents(spark, data_root):
    """Poor documents that the model hasn't seen score lower: it is fitted on 5,000 ids at most, here on all but a tenth."""
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    graded = labels.where("doc_id % 10 != 0").selectExpr("doc_id", "if(quality = 0, 0, 2 - toxic) as grade")
    rows = quality_grades(docs, graded, top=2).join(labels.where("doc_id % 10 = 0"), "doc_id").collect()
    good, poor = ([r.tail_probability for r in rows if r.quality == q] for q in (1, 0))
    auc = np.mean([g > p for g in good for p in poor])
    assert auc > 0.9, auc
    assert document_quality(spark, f"{data_root}/sf0.001").count() == 200
