"""Judge URLs by a filter list and by rules mined from its verdicts.

Entries of the list decide the URLs they fit. Spark's FP-growth finds URL
token combinations that go with blocked URLs; those rules judge the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Action and "host/path" prefix of each entry; the longest that fits decides.
FILTER_LIST = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
BLOCKED = "verdict:block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url, pattern = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(url, pattern, 2)


def listed_rule(host: Column, path: Column, entries: list[tuple[str, str]]) -> Column:
    """The longest entry that fits, as a struct of action and rule, or null.
    An entry fits its host and all subdomains if the path starts with its own."""
    fits = []
    for action, rule in sorted(entries, key=lambda e: -len(e[1])):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        found = F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + rule_path)), found))
    return F.coalesce(*fits, F.lit(None))


def url_tokens(url: Column, max_dirs: int = 4) -> Column:
    """Distinct tokens of a URL: domain endings, the first path parts with
    their digits as 0, the file ending, query keys and the scheme."""
    host, path = host_and_path(url)
    labels = F.split(host, r"\.")
    parts = F.slice(F.array_remove(F.split(path, "/"), ""), 1, max_dirs)
    keys = F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda a: a != "")
    tokens = F.concat(
        F.array(
            F.concat(F.lit("scheme:"), F.regexp_extract(url, "^(.*?)://", 1)),
            F.concat(F.lit("top:"), F.element_at(labels, -1)),
            F.concat(F.lit("site:"), F.substring_index(host, ".", -2)),
            F.concat(F.lit("host:"), host),
            F.concat(F.lit("end:"), F.regexp_extract(path, r"\.(\w+)$", 1)),
        ),
        F.transform(parts, lambda p: F.concat(F.lit("dir:"), F.regexp_replace(p, "[0-9]+", "0"))),
        F.transform(keys, lambda a: F.concat(F.lit("key:"), F.substring_index(a, "=", 1))),
    )
    return F.coalesce(F.array_distinct(F.array_compact(tokens)), F.array().cast("array<string>"))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8
) -> list[tuple[frozenset[str], float]]:
    """Token sets that predict blocking, with their confidence.

    ``labelled`` has ``tokens`` and the boolean ``blocked``. A rule stays only
    if no subset of its tokens is as reliable. Their number does not grow with
    the data: each holds for at least ``min_support`` of the rows, and a URL
    has a bounded number of tokens that frequent.
    """
    if not labelled.where("blocked").take(1):
        return []
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(items.alias("items"))
    )
    found = model.associationRules.where(F.element_at("consequent", 1) == BLOCKED)
    rules = [(frozenset(r["antecedent"]), r["confidence"]) for r in found.collect()]
    kept: list[tuple[frozenset[str], float]] = []
    for tokens, confidence in sorted(rules, key=lambda r: (len(r[0]), sorted(r[0]))):
        if not any(k <= tokens and c >= confidence for k, c in kept):
            kept.append((tokens, confidence))
    return kept


def block_confidence(tokens: Column, rules: list[tuple[frozenset[str], float]]) -> Column:
    """Confidence of the most reliable rule whose tokens all occur, else 0."""
    postings: dict[str, list[int]] = {}
    for i, (needed, _) in enumerate(rules):
        for token in needed:
            postings.setdefault(token, []).append(i)

    def best(tokens: list[str]) -> float:
        hits: dict[int, int] = {}
        for token in tokens:
            for i in postings.get(token, ()):
                hits[i] = hits.get(i, 0) + 1
        return max((rules[i][1] for i, n in hits.items() if n == len(rules[i][0])), default=0.0)

    @F.pandas_udf("double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([best(t) for t in batch], dtype="float64")

    return match(tokens)


def filter_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    entries: list[tuple[str, str]] = FILTER_LIST,
) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the deciding
    list ``rule`` (null without one), the ``verdict`` and ``block_score``, the
    confidence of the mined rules. Null URLs and ones without ``://`` have
    an empty host and path and are allowed. Other columns are not read."""
    url = F.col(url_col)
    host, path = host_and_path(url)
    parsed = pages.select(
        F.col(id_col), host.alias("host"), path.alias("path"), url_tokens(url).alias("tokens")
    )
    judged = parsed.withColumn("listed", listed_rule(F.col("host"), F.col("path"), entries))
    # URLs that the list doesn't decide count against a rule as allowed ones do.
    blocked = F.coalesce(F.col("listed.action") == "block", F.lit(False))
    labelled = judged.select("tokens", blocked.alias("blocked"))
    scored = judged.withColumn("block_score", block_confidence(F.col("tokens"), mine_rules(labelled)))
    mined = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return scored.select(
        id_col,
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.action", mined).alias("verdict"),
        "block_score",
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page in the folder."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
