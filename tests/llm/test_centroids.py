import hashlib
import math
import random

from tillroll.llm.centroids import clustered_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, point int"


def expected(rows, clusters, rounds, scale, dimensions):
    """The same clustering, one vector at a time."""
    good = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if good(v)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    centroids = [p for _, p in order[:clusters]]
    far = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    assign = lambda: [min(range(len(centroids)), key=lambda c: (far(p, centroids[c]), c)) for _, p in points]
    for _ in range(rounds):
        own = assign()
        for c in range(len(centroids)):
            members = [p for (_, p), mine in zip(points, own) if mine == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    distances = [far(p, centroids[c]) for (_, p), c in zip(points, own)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        (i or 0, c, d, sum(e for e, o in zip(distances, own) if o == c), sum(distances), digest[c])
        for (i, _), c, d in zip(points, own, distances)
    )


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x", 7) for r in rows], SCHEMA)
    return sorted((r[0] or 0, *r[1:]) for r in clustered_vectors(table, **options).collect())


def test_equals_plain_clustering_with_odd_rows(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 3, 1) for _ in range(4)]) for i in range(200)]
    rows += [(200, None), (201, [1.0]), (202, [1.0, None, 0.0, 0.0]), (203, [math.inf] * 4), (204, [math.nan] * 4)]
    rows += [(3, rows[3][1]), (205, rows[3][1]), (None, [0.5] * 4), (206, [0.0] * 4), (207, []), (208, [900.0, -900.0, 0.0, 0.0])]
    options = {"clusters": 5, "rounds": 3, "scale": 64, "dimensions": 4}
    assert found(spark, rows, **options) == expected(rows, **options)


def test_few_equal_or_no_vectors(spark):
    options = {"clusters": 5, "rounds": 2, "scale": 8, "dimensions": 2}
    for rows in ([], [(None, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0])]):
        got = found(spark, rows, **options)
        assert len(got) == len(rows)
        if rows and rows[0][0]:
            assert got == expected(rows, **options)
