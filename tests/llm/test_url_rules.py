import itertools
import random

from tillroll.llm.url_rules import filter_urls

# made-up addresses
PAGES = [
    (1, "http://www.Example.ORG/en/7", ("www.example.org", "/en/7", "org/", "allow")),
    (2, "http://example.org/en/12?q=/es/", ("example.org", "/en/12", "example.org/en/1", "block")),
    (3, "http://notexample.org/es/1", ("notexample.org", "/es/1", "org/", "allow")),
    (4, "http://a.example.org/es/1#x", ("a.example.org", "/es/1", "example.org/es/", "block")),
    (5, "http://shop.com/de/1", ("shop.com", "/de/1", "com/de/", "block")),
    (6, "http://shop.com/fr/1", ("shop.com", "/fr/1", "com/fr/", "allow")),
    (7, "http://a.org?x=1", ("a.org", "", None, "allow")),
    (8, None, ("", "", None, "allow")),
    (9, "shop.com/de/1", ("", "", None, "allow")),
    (10, "x://É.COM//de/://org/", ("É.com", "//de/://org/", None, "allow")),
    (11, "http:///only/path", ("", "/only/path", None, "allow")),
    (12, "", ("", "", None, "allow")),
]


def found(spark, rows):
    pages = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, tokens string")
    return {r.page_id: r for r in filter_urls(pages).collect()}


def test_curated_rules(spark):
    result = found(spark, [(i, u) for i, u, _ in PAGES])
    assert {i: tuple(r[1:5]) for i, r in result.items()} == {i: e for i, _, e in PAGES}


def test_mined_rules_judge_other_hosts(spark):
    rows = [(i, f"http://s{i % 9}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(400)]
    rows += [(1000, "http://s.net/de/5"), (1001, "http://s.net/fr/5"), (1002, "http://s.net/it"), (1003, f"http://s.net/{'a/' * 5000}")]
    result = found(spark, rows)
    assert [result[i].verdict for i in range(1000, 1004)] == ["block", "allow", "allow", "allow"]
    assert result[1000].learned == "path de" and result[1000].confidence == 1.0 and result[1003].learned is None


def test_long_shared_paths_end_soon(spark):
    deep = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    rows = [(i, f"http://s.com/de/{deep}/{i}") for i in range(10)] + [(10, "http://other.net/partac/x"), (11, "http://other.net/x")]
    result = found(spark, rows)
    assert result[10].verdict == "block" and result[10].learned == "path partac" and result[11].verdict == "allow"


def test_mined_verdicts_equal_brute_force(spark):
    draw = random.Random(6)
    words = ["de", "fr", "a", "b", "c", "d"]
    rows = [(i, f"http://{draw.choice(['s', 't'])}.{draw.choice(['com', 'net'])}/" + "/".join(draw.choices(words, k=3))) for i in range(300)]
    result = found(spark, rows)

    def tokens(url):
        host, *path = url.removeprefix("http://").split("/")
        return {f"host {part}" for part in host.split(".")} | {f"path {part}" for part in path}

    labelled = [(tokens(url), result[i].verdict) for i, url in rows if result[i].rule]
    counts, blocked = {}, {}
    for own, verdict in labelled:
        for size in range(1, len(own) + 1):
            for part in itertools.combinations(sorted(own), size):
                counts[part] = counts.get(part, 0) + 1
                blocked[part] = blocked.get(part, 0) + (verdict == "block")
    ranked = []
    for part, n in counts.items():
        for verdict, hits in (("block", blocked[part]), ("allow", n - blocked[part])):
            if hits >= 5 and hits / n >= 0.8:
                ranked.append((-hits / n, -hits / len(labelled), len(part), part, verdict))
    ranked.sort()
    open_urls = [(i, tokens(url)) for i, url in rows if not result[i].rule]
    assert len(open_urls) > 50
    for i, own in open_urls:
        best = next((rule for rule in ranked if set(rule[3]) <= own), None)
        assert result[i].verdict == (best[4] if best else "allow")
        assert result[i].learned == (" + ".join(best[3]) if best else None)


def test_empty_table(spark):
    assert found(spark, []) == {}
