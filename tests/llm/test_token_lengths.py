import tiktoken

from tillroll.llm.token_lengths import SPLIT_PATTERN, count_tokens, length_histogram, token_counts


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 10, 2_000_000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    assert [r.n_tokens for r in sorted(rows)] == sorted(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n >= r.n_tokens]
        assert (r.documents, r.documents_from, r.tokens_from) == (lengths.count(r.n_tokens), len(longer), sum(longer))
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share_within - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12


def test_counts_of_odd_texts(spark):
    texts = [None, "", "hello world", "hello world", "<|endoftext|>", "a " * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    counts = sorted(r.n_tokens for r in token_counts(docs).collect())
    assert counts[:4] == [0, 0, 2, 2] and counts[4] > 3 and counts[5] >= 100_000
    assert length_histogram(token_counts(docs.limit(0))).collect() == []


def test_long_white_space_counts_as_the_pattern_does():
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"\n\n": 257, b"    ": 258, b" a": 259, b" \n": 260}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for space in (" " * 1501, "\n" * 1500, " \n\t\u2003\x85" * 300, " " * 999):
        for text in (space, f"a{space}", f"{space}a", f"a!{space}'s {space}1\x1c{space}", f"{space}\n a"):
            assert count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert count_tokens(encoding, "a" + " " * 1_000_001 + "a") == 250_002
    assert count_tokens(encoding, "\n" * 1_000_000) == 500_000
