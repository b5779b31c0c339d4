import random

import numpy as np
import pyarrow as pa

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import CANDIDATE_VALUES, _sketch_batches, near_duplicates


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3)))


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def invented_texts(seed=3):
    """Made-up texts: copies, edited copies at and around the limit, chains, odd white space and short texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "One\x0btwo  three", "a b c d", "é É", "É É"]
    for size in (12, 40, 60, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, size // 20, size // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = word()
                texts.append("\n".join(copy).upper() if edits == 2 else " ".join(copy))
    chain = [word() for _ in range(80)]
    for i in range(30):
        chain[rng.randrange(80)] = word()
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def found(spark, rows, **limits):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, **limits).collect()}


def test_equals_all_pairs(spark):
    rows = invented_texts()
    assert found(spark, rows) == brute_force(rows)


def test_large_group_stays_connected(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(120)]
    rows = []
    for i in range(2300):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(120)] = word()
        rows.append((i, " ".join(copy)))
    result = found(spark, rows)
    assert {c for _, c, _ in result.values()} == {0}


def test_family_larger_than_a_task_keeps_every_link(spark):
    # made-up copies of one text, each edited elsewhere: linked with the original but not with each other
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(200)]
    rows = [(500, " ".join(base))]
    for i in range(400):
        copy = list(base)
        for place in rng.sample(range(5, 195, 10), 4):
            copy[place] = word()
        rows.append((i, " ".join(copy)))
    expected = brute_force(rows)
    assert {c for _, c, _ in expected.values()} == {0}
    assert found(spark, rows, family_shingles=4000) == expected


def test_only_near_copies_among_very_long_texts_are_candidates():
    # made-up texts of 300,000 words; the last is an edited copy of the first
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, 1 << 40, 300_000).astype(str) for _ in range(12)]
    texts.append(np.where(rng.random(300_000) < 0.02, "edited", texts[0]))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(13)), "text": [" ".join(t) for t in texts]})
    (result,) = _sketch_batches(iter([batch]))
    values = np.array([np.frombuffer(s, ">u2") for s in result.column("signature").to_pylist()])
    equal = {(i, j): (values[i] == values[j]).sum() for i in range(13) for j in range(i)}
    assert equal.pop((12, 0)) >= CANDIDATE_VALUES
    assert max(equal.values()) < 5


def test_odd_rows(spark):
    assert found(spark, []) == {}
    text = "the same few words in a row of a dozen or so words"
    docs = spark.createDataFrame(
        [(1, text, "x"), (1, text, "x"), (None, text, "y"), (2, text + " more", None), (3, "w " * 200_000, "z")],
        "doc_id long, text string, family string",
    )
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [(0, 10, None, True), (1, 10, 1, True), (1, 10, 1, True), (2, 11, 1, False), (3, 1, 3, True)]


def test_components_of_long_path_and_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(7, 7), (None, 3)]
    result = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(200, 300)} | {5: 5}
    assert {r.node: r.component for r in result} == expected and len(result) == len(expected)
