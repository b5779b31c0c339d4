"""URL filtering: curated rules first, then association rules mined from labelled URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

ALLOW, BLOCK = "allow", "block"

#: Curated rules: verdict, host, start of the path.
CURATED_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

#: Share of the labelled URLs that a mined rule's combination must occur in.
MIN_SUPPORT = 0.001
#: URLs that it must occur in at least.
MIN_URLS = 5
#: Share of the URLs with the combination that must carry the rule's label.
MIN_CONFIDENCE = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ``A-Z`` lower-cased; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))


def curated_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = CURATED_RULES) -> Column:
    """The longest fitting rule as (``rule``, ``verdict``), or null; of equally long ones, the first listed.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*(
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, rule_path in longest_first
    ))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its host's labels and their parts at hyphens, and its path's segments.

    Digits read as ``0``, a run as one, so numbered pages share tokens.
    """
    parts = F.filter(F.split(host, r"[.-]"), lambda part: part != "")
    segments = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda part: part != "")
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(parts, lambda part: F.concat(F.lit("host "), part)),
        F.transform(segments, lambda part: F.concat(F.lit("path "), part)),
    )))


def token_classes(labelled: DataFrame) -> DataFrame:
    """Tokens that always occur together in the labelled URLs, as (``token``, ``leader``, ``urls``).

    Any of them says as much as all, so the first one leads the others and alone takes part in mining: a path that many
    URLs share brings one token, not a rule for every choice of its segments.  ``urls`` counts the URLs with the token.
    """
    sets = labelled.groupBy("tokens").count()
    found = sets.select(F.xxhash64("tokens").alias("one"), F.xxhash64("tokens", F.lit(1)).alias("two"), "count", F.explode("tokens").alias("token"))
    places = found.groupBy("token").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.sum("count").alias("urls"))
    leaders = places.groupBy("one", "two", "urls").agg(F.min("token").alias("leader"))
    return places.join(leaders, ["one", "two", "urls"]).select("token", "leader", "urls")


def mine_rules(
    labelled: DataFrame, classes: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that predict a label: (``tokens``, ``verdict``, ``confidence``, ``support``).

    ``labelled`` has ``tokens`` and ``verdict``, ``classes`` comes from ``token_classes``, and rules name leaders only.
    The label is one more token of its row for FP-growth, and rules whose consequent is a label are kept.
    """
    leading = labelled.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(
        classes.where("token = leader").select("token"), "token"
    ).groupBy("tokens").agg(F.collect_set("token").alias("leaders"))
    label = F.concat(F.lit("label "), "verdict")
    baskets = labelled.join(leading, "tokens").select(F.concat("leaders", F.array(label)).alias("items"))
    rows = max(1, labelled.count())
    support = min(1.0, max(min_support, MIN_URLS / rows))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    is_label, enough = F.col("consequent")[0].startswith("label "), F.round(F.col("support") * rows) >= MIN_URLS
    return model.associationRules.where(is_label & enough).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len("label ") + 1, 100).alias("verdict"),
        "confidence", "support",
    )


def matched_rules(tokens: DataFrame, rules: DataFrame, classes: DataFrame) -> DataFrame:
    """Best mined rule of each distinct token set: (``tokens``, ``learned``, ``learned_verdict``, ``confidence``).

    A set holds a rule if it has a token of each class that the rule names; the smallest such tokens stand for it.
    An inverted index lists each rule under its rarest token, so common tokens lead to few rules.  The most confident
    rule wins, then the best supported, then the shortest, then the first by its tokens.  Sets without a rule give no row.
    """
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(classes, "token").groupBy("tokens").agg(
        F.min(F.struct("urls", "token"))["token"].alias("leader")
    )
    index = rules.join(rarest, "tokens").withColumnRenamed("tokens", "needs")
    own = (
        tokens.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(classes, "token")
        .groupBy("tokens", "leader").agg(F.min("token").alias("token"))
        .groupBy("tokens").agg(F.map_from_entries(F.collect_list(F.struct("leader", "token"))).alias("own"))
    )
    held = own.select("tokens", "own", F.explode(F.map_keys("own")).alias("leader")).join(index, "leader").where(
        F.size(F.array_except("needs", F.map_keys("own"))) == 0
    )
    found = F.struct(
        (-F.col("confidence")).alias("doubt"), (-F.col("support")).alias("rarity"), F.size("needs").alias("length"),
        F.array_sort(F.transform("needs", lambda leader: F.element_at("own", leader))).alias("needs"), "verdict",
    )
    return held.groupBy("tokens").agg(F.min(found).alias("found")).select(
        "tokens", F.array_join("found.needs", " + ").alias("learned"),
        F.col("found.verdict").alias("learned_verdict"), (-F.col("found.doubt")).alias("confidence"),
    )


def filter_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str, str], ...] = CURATED_RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Verdict for the ``url`` of each row of ``pages`` (``page_id``, ``url``).

    A curated rule decides where one fits.  Those decisions are also the labels from which FP-growth mines
    token combinations, and the mined rules judge the other URLs.  A URL that no rule knows is allowed.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (the curated rule or null), ``verdict``, ``learned`` (the
    mined rule that decided, or null) and its ``confidence``, a row per row of ``pages``.

    A null URL, or one without ``://``, has an empty host and path.  Other columns are ignored.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = stored(judged.select(
        "*", curated_rule(F.col("host"), F.col("path"), rules).alias("curated"),
        url_tokens(F.col("host"), F.col("path")).alias("tokens"),
    ))
    labelled = judged.where("curated is not null").select("tokens", "curated.verdict")
    classes = stored(token_classes(labelled))
    is_open = F.col("curated").isNull() & (F.size("tokens") > 0)
    open_urls = judged.where(is_open)
    learned = matched_rules(open_urls, mine_rules(labelled, classes, min_support, min_confidence), classes)
    own = ["page_id", "host", "path", "curated", "learned", "learned_verdict", "confidence"]
    return open_urls.join(learned, "tokens", "left").select(*own).unionByName(
        judged.where(~is_open).select("page_id", "host", "path", "curated"), allowMissingColumns=True
    ).select(
        "page_id", "host", "path", "curated.rule",
        F.coalesce("curated.verdict", "learned_verdict", F.lit(ALLOW)).alias("verdict"), "learned", "confidence",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL verdict of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
