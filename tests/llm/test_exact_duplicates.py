import hashlib

from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import content_hash, exact_duplicates

ROWS = [
    (1, "a b"), (2, "ab "), (3, " a\tb\n"), (4, "A b"), (5, None), (6, ""), (7, " \x0b\x0c\r"), (8, "é"), (9, "é "),
    (10, "a\u00a0b"), (11, "x" * 300_000), (12, "x" * 300_000), (13, "x" * 299_999 + "y"),
]


def expected(rows):
    plain = lambda t: (t or "").translate({c: None for c in b" \t\n\x0b\x0c\r"})
    out = {}
    for doc_id, text in rows:
        group = [(-len(t or ""), i) for i, t in rows if plain(t) == plain(text)]
        keep = min(group)[1]
        out[doc_id] = (keep, len(group), keep == doc_id, hashlib.sha256(plain(text).encode()).hexdigest())
    return out


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, hash string, content string")
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, **options).collect()}


def test_groups_and_kept_rows(spark):
    assert found(spark, ROWS) == expected(ROWS)


def test_texts_of_equal_hash_are_told_apart(spark):
    weak = lambda text: F.substring(content_hash(text), 1, 0)
    assert found(spark, ROWS, hashed=weak) == expected(ROWS)


def test_empty_table_and_rows_without_id_or_repeated(spark):
    assert found(spark, []) == {}
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert rows == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
