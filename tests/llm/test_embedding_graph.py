import numpy as np

from tillroll.llm import embedding_graph as module
from tillroll.llm.embedding_graph import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, node string, vector int, copies int, shards int"


def expected(rows, similarity):
    """Links and components from all pairs."""
    good = {}
    for n, (_, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[n] = v
    out = {n: (i, 0, i) for n, (i, _) in enumerate(rows)}
    if good:
        units = np.array(list(good.values()), float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= similarity
        ids = np.array([rows[n][0] for n in good])
        low = ids.copy()
        while ((step := np.where(near, low, low.max()).min(axis=1)) != low).any():
            low = step
        out |= {n: (rows[n][0], int(near[k].sum()) - 1, int(low[k])) for k, n in enumerate(good)}
    return sorted(out.values())


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x", 7, 1, 2) for r in rows], SCHEMA)
    result = near_duplicate_vectors(table).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in result)
    return sorted((r.vec_id, r.n_links, r.component_id) for r in result)


def planted(draw, groups, size, noise):
    """Random directions, some with near copies around them."""
    centers = draw.normal(size=(groups, 32))
    return [(c + noise * draw.normal(size=32)).tolist() for c in centers for _ in range(size)]


def test_equals_all_pairs_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 150)
    monkeypatch.setattr(module, "SEARCHES", 100)
    monkeypatch.setattr(module, "OVERLAPS", (2, 12))
    monkeypatch.setattr(module, "RECALL", 1.0)
    draw = np.random.default_rng(4)
    vectors = planted(draw, 700, 1, 0) + planted(draw, 60, 4, 0.2) + planted(draw, 1, 300, 0.25)
    vectors += [vectors[5]] * 40 + [[2 * x for x in vectors[6]]]
    order = draw.permutation(len(vectors))
    rows = [(int(i), vectors[n]) for i, n in enumerate(order)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None] + [1.0] * 31), (5004, [float("inf")] * 32)]
    assert found(spark, rows) == expected(rows, 0.9)


def test_few_vectors(spark):
    assert found(spark, []) == []
    assert found(spark, [(3, None)]) == [(3, 0, 3)]
    for rows in ([(4, [1.0, 0.0])], [(4, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (9, [-1.0, 0.0])]):
        assert found(spark, rows) == expected(rows, 0.9)
