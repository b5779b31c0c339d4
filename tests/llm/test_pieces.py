import sentencepiece

from tillroll.llm.pieces import Vocabulary, decode_documents, default_model, document_pieces, encode_documents

TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "The cat sat on the mat.", "tabs\tand\r\nlines\n\n  indented", "漢字 and 😀 and \u2581",
    "naïve café", "x" * 30_000, "word " * 50_000, "\x00\x0b\u00a0",
]


def best_by_brute_force(vocabulary, word):
    """Highest total score over all ways to cut a word into pieces."""
    if not word:
        return 0.0
    return max(
        vocabulary.pieces[word[:n]][1] + best_by_brute_force(vocabulary, word[n:])
        for n in range(1, len(word) + 1) if word[:n] in vocabulary.pieces
    )


def test_shared_prefixes_find_the_best_pieces():
    vocabulary = Vocabulary.load(default_model())
    scores = {i: s for i, s in vocabulary.pieces.values()}
    words = sorted([" internal", " international", " inter", " interest", " in", "internal", " token", " tokenizer"])
    for word, ids in vocabulary.encode_words(words):
        assert abs(sum(scores[i] for i in ids) - best_by_brute_force(vocabulary, word)) < 1e-9


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "b", None)], "doc_id long, text string, ids string")
    encoded = encode_documents(docs)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.restored for r in rows.values()) and rows[0].ids == rows[1].ids == []
    decoded = {r.doc_id: r.text for r in decode_documents(encoded.drop("text")).collect()}
    assert all(decoded[i] == (t or "") for i, t in enumerate(TEXTS))
    assert encode_documents(docs.limit(0)).collect() == []


def test_given_documents(spark, data_root):
    rows = document_pieces(spark, f"{data_root}/sf0.001").collect()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in rows)
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    merged = sum(len(model.encode(r.text)) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect())
    assert sum(r.n_tokens for r in rows) < 1.05 * merged
