"""Frequent item sets and rules against hand-computed values and a brute-force enumeration."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import baskets


def basket_frame(spark, sets):
    return spark.createDataFrame([(str(i), sorted(set(s))) for i, s in enumerate(sets)], "invoice_no string, items array<string>")


def test_hand_computed_rules(spark):
    b = basket_frame(spark, ["ABC", "AB", "AC", "BD", "ABD"])
    sets = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(b, 0.4).collect()}
    assert sets == {("A",): 4, ("B",): 4, ("C",): 2, ("D",): 2, ("A", "B"): 3, ("A", "C"): 2, ("B", "D"): 2}
    rules = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"])
        for r in baskets.association_rules(b, 0.4, 0.6).collect()
    }
    assert rules == {
        (("A",), ("B",)): (0.75, 0.9375, 0.6),
        (("B",), ("A",)): (0.75, 0.9375, 0.6),
        (("C",), ("A",)): (1.0, 1.25, 0.4),
        (("D",), ("B",)): (1.0, 1.25, 0.4),
    }


def brute_force(sets, min_support):
    n = len(sets)
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            freq = sum(1 for s in sets if set(combo) <= s)
            if freq / n >= min_support:
                out[combo] = freq
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.sets(st.sampled_from("ABCDEFG"), min_size=1, max_size=6), min_size=1, max_size=25),
    st.sampled_from([0.1, 0.2, 0.3]),
)
def test_matches_brute_force(spark, sets, min_support):
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(basket_frame(spark, sets), min_support).collect()}
    assert got == brute_force(sets, min_support)


def test_large_basket_does_not_break_mining(spark):
    # One invoice holding many items, as lines without an invoice number form.
    big = [f"item{i:04d}" for i in range(600)]
    sets = [big] + [big[i : i + 3] for i in range(0, 60, 3)] * 3
    b = basket_frame(spark, sets)
    out = baskets.frequent_itemsets(b, 0.05)
    assert out.count() > 0


def test_top_rules_order(spark):
    b = basket_frame(spark, ["ABC", "AB", "AC", "BD", "ABD"])
    rules = baskets.association_rules(b, 0.4, 0.6)
    top = baskets.top_rules(rules, 2).collect()
    assert [tuple(r["antecedent"]) for r in top] == [("C",), ("D",)]
    only_a = baskets.rules_for_item(rules, "A").collect()
    assert [tuple(r["consequent"]) for r in only_a] == [("B",)]


def test_sets_are_counted_where_the_baskets_lie(spark):
    sets = ["ABC", "AB", "AC", "BD", "ABD", "BCD", "ABC", "CD"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        pieces = baskets.basket_pieces(basket_frame(spark, sets), list("ABCD")).persist()
        pairs = spark.createDataFrame([([0, 1],), ([1, 3],), ([2, 3],), ([0, 3],)], "codes array<int>")
        counted = baskets.supported(pairs, pieces, 2, 2)
        assert {tuple(r["codes"]): r["freq"] for r in counted.collect()} == {(0, 1): 4, (1, 3): 3, (2, 3): 2}
        assert pieces.count() >= 4
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    shuffled = [line for line in counted._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(shuffled) == 1 and "Cross" in shuffled[0] and "rightHint=(strategy=broadcast)" in shuffled[0]
