"""Score document quality with a sparse ensemble of rules.

A random forest over text statistics proposes rules: every path through a tree
is a conjunction of thresholds. A logistic regression with an L1 penalty gives
most of them no weight. What is left compiles into one Spark column
expression, so scoring needs no user function and no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.workspace import checkpointed

#: Characters counted per word of a text.
CHARACTERS = {
    "symbols": "#*$%&@^~<>{}[]\\",
    "bars": "|_=+/",
    "shouts": "!?",
    "stops": ".,;:",
    "digits": "0123456789",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
STATISTICS = ["n_words", "word_chars", "distinct_words", "lines", *CHARACTERS]


def text_statistics(text: Column) -> Column:
    """A struct of the statistics in ``STATISTICS``; null counts as empty.

    Apart from ``n_words`` all are ratios to the number of words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "\\s+"), "")
    n_words = F.size(words).cast("double")
    # A one-element array binds the words, which are then split only once.
    bound = F.transform(
        F.array(F.struct(n_words.alias("n"), F.size(F.array_distinct(words)).alias("d"))),
        lambda w: F.struct(
            w["n"].alias("n_words"),
            (F.length(text) / F.greatest(w["n"], F.lit(1))).alias("word_chars"),
            (w["d"] / F.greatest(w["n"], F.lit(1))).alias("distinct_words"),
            (_count(text, "\n") / F.greatest(w["n"], F.lit(1))).alias("lines"),
            *[
                (_count(text, of) / F.greatest(w["n"], F.lit(1))).alias(name)
                for name, of in CHARACTERS.items()
            ],
        ),
    )
    return bound[0]


def _count(text: Column, of: str) -> Column:
    return F.length(text) - F.length(F.translate(text, of, ""))


Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions; ``intercept`` alone is the score's prior."""

    intercept: float
    weights: dict[frozenset[Condition], float] = field(default_factory=dict)

    def score(self, stats: str) -> Column:
        """Probability of label 1 from the struct column named ``stats``."""
        terms = [F.when(holds(rule, stats), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        total = reduce(lambda a, b: a + b, terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[Condition], stats: str) -> Column:
    parts = [
        F.col(f"{stats}.{name}") <= at if op == "<=" else F.col(f"{stats}.{name}") > at
        for name, op, at in sorted(rule)
    ]
    return reduce(lambda a, b: a & b, parts)


def tree_paths(description: str, names: list[str]) -> set[frozenset[Condition]]:
    """The paths of a forest, from the text in which Spark describes it.

    Every node on the way to a leaf gives a rule too. Of several thresholds on
    one statistic and side only the tightest stays.
    """
    rules = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [p for p in path if p[0] < depth]
        path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
        tightest: dict[tuple[str, str], float] = {}
        for _, (name, op, at) in path:
            before = tightest.get((name, op), at)
            tightest[name, op] = min(before, at) if op == "<=" else max(before, at)
        rules.add(frozenset((name, op, at) for (name, op), at in tightest.items()))
    return rules


def fit_rules(
    labelled: DataFrame, n_trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleEnsemble:
    """Learn from rows with a struct ``stats`` and a ``label`` of 0 or 1.

    Without both labels there is nothing to learn: the score is then the share
    of label 1, or 0.5 for no rows at all.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 0.5) / (total + 1)
        return RuleEnsemble(math.log(share / (1 - share)))
    flat = labelled.select("stats.*", F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt", featuresCol="x"
    ).fit(VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(flat))
    rules = sorted(tree_paths(forest.toDebugString, STATISTICS), key=sorted)
    if not rules:
        share = counts[1] / total
        return RuleEnsemble(math.log(share / (1 - share)))
    columns = [f"r{i}" for i in range(len(rules))]
    fired = labelled.select(
        F.col("label").cast("double").alias("label"),
        *[holds(rule, "stats").cast("double").alias(c) for rule, c in zip(rules, columns, strict=True)],
    )
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60, featuresCol="x"
    ).fit(VectorAssembler(inputCols=columns, outputCol="x").transform(fired))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def is_held_out(id_col: Column, folds: int = 5) -> Column:
    """Rows kept from learning: fold 0 by the CRC-32 of the id as text. Rows
    without an id are held out too."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == 0, F.lit(True))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleEnsemble:
    """Fit the ensemble on labelled documents that are not held out.

    ``max_rows`` bounds the labels learned from; the ones taken are spread
    evenly over the ids by a hash. Labels other than 0 and 1 are ignored.
    """
    sample = (
        labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~is_held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    # At most max_rows ids and labels are broadcast.
    labelled = texts.join(F.broadcast(sample), "id").select(
        text_statistics(F.col("text")).alias("stats"), "label"
    )
    return fit_rules(checkpointed(labelled))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to
    1) and ``predicted`` (1 from ``threshold`` on). Only the text is scored;
    null and empty texts get the score of a text without words."""
    model = learn_quality(docs, labels)
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    scored = stats.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score("stats").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    model = learn_quality(docs, labels)
    names = docs.columns
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), text_statistics(F.col("text")).alias("stats")
    )
    return rows.where(model.score("stats") >= threshold).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of every document in the folder."""
    return score_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/labels.parquet"),
    )
